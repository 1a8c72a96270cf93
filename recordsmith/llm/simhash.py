"""Near-duplicate texts by SimHash fingerprints, linked through a Gray-order hierarchical index.

Fingerprints that differ in at most `distance` bits agree in at least one of
`distance + 1` bit blocks, and in one of as many parts of the other bits. Every
distinct fingerprint is sent to one group for each block and part. A task sorts a group by Gray rank and puts a hierarchy over it: a node
holds the bits that all fingerprints below it share. Pairs of nodes are followed
from the top; a pair whose shared bits already differ too often is dropped with
all that is below, and a pair that cannot differ too often is linked as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.staging import staged, stored
from recordsmith.llm.text import raw_texts
from recordsmith.operators.graph import components

SHINGLE = 3  # words
DISTANCE = 3  # bits
BITS = 64
FAN_OUT = 8  # nodes below a node
PAIRS_AT_ONCE = 200_000
SEED = 42


def fingerprint(raw: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of the lower-cased words' shingles, repeats included; zero without words."""
    words = raw.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    last = ends[min(shingle, len(words)) - 1:]
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                          zip(starts[:n].tolist(), last.tolist(), strict=True)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 65536):
        part = hashed[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a whole text as a long with the same 64 bits."""
    @F.arrow_udf("long")
    def printed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(raw, shingle) for raw in raw_texts(texts)], np.uint64).view(np.int64))
    return printed(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Forest:
    """Groups of linked places, each known by its smallest place."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def _find(self, at: np.ndarray) -> np.ndarray:
        while not np.array_equal(up := self.root[at], at):
            at = up
        return at

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self._find(a), self._find(b)
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.root, b, a)  # a root may be offered several; the others come round again

    def roots(self) -> np.ndarray:
        return self._find(np.arange(len(self.root)))


class GrayIndex:
    """Hierarchy over fingerprints sorted by (group, Gray rank); level 0 holds the fingerprints themselves."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray) -> None:
        self.ones, self.zeros, self.first = [prints], [~prints], [np.arange(len(prints))]
        self.below: list[np.ndarray] = []  # of each upper level: where its nodes' children begin
        while len(groups) and (groups[1:] == groups[:-1]).any():
            begins = np.concatenate([[True], groups[1:] != groups[:-1]])
            place = np.arange(len(groups))
            place -= np.maximum.accumulate(np.where(begins, place, 0))
            starts = np.flatnonzero(place % FAN_OUT == 0)
            self.below.append(np.append(starts, len(groups)))
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], starts))
            self.zeros.append(np.bitwise_and.reduceat(self.zeros[-1], starts))
            self.first.append(self.first[-1][starts])
            groups = groups[starts]

    def linked(self, distance: int) -> np.ndarray:
        """For each fingerprint the first one of those it is linked to, directly or through others."""
        forest = _Forest(len(self.ones[0]))
        top = len(self.below)
        roots = np.arange(len(self.ones[top]))
        work = [(top, roots, roots)]
        while work:
            level, a, b = work.pop()
            if len(a) > PAIRS_AT_ONCE:
                work += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            differ = np.bitwise_count((self.ones[level][a] & self.zeros[level][b])
                                      | (self.zeros[level][a] & self.ones[level][b])).astype(np.int64)
            if not level:
                near = differ <= distance
                forest.link(a[near], b[near])
                continue
            shared = np.bitwise_count((self.ones[level][a] | self.zeros[level][a])
                                      & (self.ones[level][b] | self.zeros[level][b])).astype(np.int64)
            whole = differ + BITS - shared <= distance  # whatever the open bits are
            self._link_whole(forest, level, a[whole], b[whole])
            open_ = (differ <= distance) & ~whole
            work.append((level - 1, *self._children(level, a[open_], b[open_])))
        return forest.roots()

    def _link_whole(self, forest: _Forest, level: int, a: np.ndarray, b: np.ndarray) -> None:
        ends = np.append(self.first[level][1:], len(self.ones[0]))
        for node in (a, b):
            sizes = ends[node] - self.first[level][node]
            begin = np.repeat(self.first[level][node], sizes)
            forest.link(begin, begin + _places(sizes))
        forest.link(self.first[level][a], self.first[level][b])

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a child of `a` and one of `b`; of a node with itself, each pair once."""
        starts = self.below[level - 1]
        wide, high = starts[a + 1] - starts[a], starts[b + 1] - starts[b]
        at = _places(wide * high)
        which = np.repeat(np.arange(len(a)), wide * high)
        x, y = starts[a[which]] + at // high[which], starts[b[which]] + at % high[which]
        once = (a[which] != b[which]) | (x < y) | ((x == y) & (level > 1))
        return x[once], y[once]


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _links(distance: int):
    """A function over batches sorted by group: each group whole, as (fingerprint, first one it is linked to)."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, prints in _whole_groups(batches):
            order = np.lexsort((gray_rank(prints), groups))
            groups, prints = groups[order], prints[order]
            root = GrayIndex(groups, prints).linked(distance)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[moved].view(np.int64)), pa.array(prints[root[moved]].view(np.int64))], names=["a", "b"])
    return linked


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join batches so that no group is divided between two."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        groups = batch.column("group").to_numpy()
        prints = batch.column("print").to_numpy().view(np.uint64)
        if not len(groups):
            continue
        cut = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
        if cut or (held and held[-1][0][-1] != groups[0]):
            held.append((groups[:cut], prints[:cut]))
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held = []
        held.append((groups[cut:], prints[cut:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column `print`) within `distance` bits of each other.

    Not every close pair is listed: the links of a group of fingerprints form a
    star, from which all its members can be reached.
    """
    blocks = distance + 1
    width = BITS // blocks
    part = (BITS - width) // blocks
    groups = []
    for i in range(blocks):
        turned = F.col("print") if not i else F.shiftrightunsigned("print", width * i).bitwiseOR(F.shiftleft("print", BITS - width * i))
        for j in range(blocks):
            # Two fingerprints that share a block also share one of as many parts of the other bits.
            shared = F.shiftrightunsigned(turned, width + part * j).bitwiseAND((1 << part) - 1)
            block = turned.bitwiseAND((1 << width) - 1)
            groups.append(F.xxhash64(block, shared, F.lit(blocks * i + j)))
    block = F.explode(F.array(*groups))
    grouped = prints.select(block.alias("group"), "print").repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(_links(distance), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, print, component_id) for every document row.

    `component_id` is the smallest id among all documents that can be reached over
    fingerprints within `distance` bits, the document itself included. Null and
    empty texts have fingerprint zero and are linked like any other. Null ids are
    kept; a group of documents without any id has a null component.
    """
    prints = staged(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")))
    rooted = _rooted(prints.groupBy("print").agg(F.min("doc_id").alias("first")), distance)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def _rooted(firsts: DataFrame, distance: int) -> DataFrame:
    """(print, first, root) for distinct fingerprints; those of one group share their root."""
    found = components(links(firsts.select("print"), distance))
    return firsts.join(found, F.col("print") == F.col("a"), "left").select(
        "print", "first", F.coalesce("b", "print").alias("root"))


def one_of_each(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each group one row stays, the first of those with the smallest id.

    Rows that share an id are told apart. A row without an id stays only where no row of its group has one.
    """
    # Rows are numbered once: what follows reads them as they were stored.
    rows = stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"),
                                   fingerprints(F.col("text"), shingle).alias("print")))
    place = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    rooted = _rooted(rows.groupBy("print").agg(F.min(place).alias("first")), distance)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("print", "root").join(kept, "root").select("print", F.col("first.row").alias("kept"))
    # Stored by themselves, the numbers of the rows to drop are few, and Spark knows how few: texts needn't be shuffled.
    dropped = stored(rows.select("row", "print").join(named, "print").where("row <> kept").select("row"))
    return rows.join(dropped, "row", "left_anti").select("document.*")
