"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

To find the nearest entry, the space of a part is cut into cells. For a cell, the
least and the greatest distance from any point in it to each entry are known; an
entry whose least distance is above another's greatest is never nearest there. Each
task keeps the remaining entries of the cells that it has met, and only those are
compared exactly. Everything is done in whole numbers, so results don't depend on
how rows are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024  # steps per unit
PARTS = 4
ENTRIES = 256
ROUNDS = 4
CELLS = 256  # at most, for each part


class Grid:
    """The cells of one part and the entries that can be nearest in each."""

    def __init__(self, entries: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.entries, self.low = entries, low
        # The longest sides are halved until there are CELLS cells.
        cuts, side = np.ones(len(low), np.int64), (high - low + 1).astype(np.float64)
        while len(side) and cuts.prod() * 2 <= CELLS and side.max() > 1:
            longest = side.argmax()
            cuts[longest] *= 2
            side[longest] /= 2
        self.cuts, self.step = cuts, -(-(high - low + 1) // cuts)
        self.weight = np.cumprod(np.concatenate([[1], cuts[:-1]]))[:len(cuts)]
        # Sums of squares stay whole in 64-bit floats, which multiply faster, up to 53 bits.
        reach = max(int(np.abs(x).max(initial=0)) for x in (entries, low, high))
        largest = len(low) * (2 * reach) ** 2
        if largest >= 1 << 60:
            raise ValueError("vector components are too large for whole squared distances")
        self.kind = np.float64 if largest < 1 << 53 else np.int64
        self.near: dict[int, np.ndarray] = {}

    def candidates(self, cell: int) -> np.ndarray:
        """Entries that no other one beats everywhere in a cell, in ascending order."""
        if cell not in self.near:
            low = self.low + cell // self.weight % self.cuts * self.step
            high = low + self.step - 1
            least = (np.maximum(np.maximum(low - self.entries, self.entries - high), 0) ** 2).sum(1)
            most = (np.maximum(np.abs(self.entries - low), np.abs(self.entries - high)) ** 2).sum(1)
            self.near[cell] = np.flatnonzero(least <= most.min())
        return self.near[cell]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry of each point, the lowest of equally near ones, and the squared distance."""
        cells = (points - self.low) // self.step @ self.weight
        order = np.argsort(cells, kind="stable")
        chosen, error = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
        for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1) if len(points) else []:
            near = self.candidates(int(cells[rows[0]]))
            entries, own = self.entries[near].astype(self.kind), points[rows].astype(self.kind)
            apart = (entries ** 2).sum(1) - 2 * (own @ entries.T)
            best = apart.argmin(1)
            chosen[rows] = near[best]
            error[rows] = apart[np.arange(len(rows)), best] + (own ** 2).sum(1)
        return chosen, error


def _points(vectors: pa.Array, size: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int64).reshape(-1, PARTS, size // PARTS)


def _sums(place: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(place), *map(pa.array, values)], names=["place", "a", "b"])


def _extent(size: int):
    """A function over vectors: the least and greatest component at every place."""
    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch.column("vector"), size).reshape(-1, size)
            if len(points):
                yield _sums(np.arange(size), points.min(0), points.max(0))
    return extent


def _grids(codebooks: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[Grid]:
    return [Grid(*part) for part in zip(codebooks, low, high, strict=True)]


def _gathered(codebooks: np.ndarray, low: np.ndarray, high: np.ndarray):
    """A function over vectors: for every component of an entry, the sum and number of the points nearest to the entry."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids, total = _grids(codebooks, low, high), np.zeros_like(codebooks)
        count = np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            points = _points(batch.column("vector"), low.size)
            for part, grid in enumerate(grids):
                chosen, _ = grid.nearest(points[:, part])
                np.add.at(total[part], chosen, points[:, part])
                count[part] += np.bincount(chosen, minlength=count.shape[1])
        used = np.flatnonzero(np.repeat(count.ravel(), codebooks.shape[2]))
        yield _sums(used, total.ravel()[used], np.repeat(count.ravel(), codebooks.shape[2])[used])
    return gathered


def _coded(codebooks: np.ndarray, low: np.ndarray, high: np.ndarray):
    """A function over vectors: their codes and errors."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = _grids(codebooks, low, high)
        for batch in batches:
            points = _points(batch.column("vector"), low.size)
            found = [grid.nearest(points[:, part]) for part, grid in enumerate(grids)]
            code = np.stack([chosen for chosen, _ in found], 1).astype(np.int32).ravel()
            ends = np.arange(0, len(code) + 1, PARTS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(code)),
                 pa.array(sum(error for _, error in found))], names=["vec_id", "label", "code", "error"])
    return coded


def compressed(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of the rows of (vec_id, vector, label), and the codebooks by part, entry and place.

    Components are counted in steps of 1/1024, rounded down. A codebook starts as the
    parts of the first ENTRIES vectors by id; in each round an entry moves to the mean,
    rounded down, of the parts nearest to it. `code` has one entry number for each part,
    `error` is the squared distance to the entries in steps.

    Left out are rows whose vector is null, holds nulls or numbers that aren't finite, or
    differs in length from that of the smallest id. Null ids come last; rows that share an
    id are ordered by their vectors. Without rows the codebooks are empty.
    """
    limit = F.lit(float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), "vector", F.col("label").cast("long")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)))
    size = rows.agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size("vector").alias("size")))["size"]).first()[0] or 0
    if size % PARTS:
        raise ValueError(f"vectors of {size} components have no {PARTS} equal parts")
    rows = rows.where(F.size("vector") == size)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"]
    codebooks = _points(first.combine_chunks(), size).transpose(1, 0, 2).copy() if size else np.zeros((PARTS, 0, 0), np.int64)
    low, high = np.zeros((2, size), np.int64)
    for place, least, most in (rows.mapInArrow(_extent(size), "place long, a long, b long").groupBy("place")
                               .agg(F.min("a"), F.max("b")).collect() if size else []):
        low[place], high[place] = least, most
    box = low.reshape(PARTS, -1), high.reshape(PARTS, -1)
    for _ in range(rounds if size else 0):
        sums = rows.mapInArrow(_gathered(codebooks, *box), "place long, a long, b long")
        found = sums.groupBy("place").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
        codebooks.reshape(-1)[found["place"].to_numpy()] = found["a"].to_numpy() // found["b"].to_numpy()
    return rows.mapInArrow(_coded(codebooks, *box), "vec_id long, label long, code array<int>, error long"), codebooks
