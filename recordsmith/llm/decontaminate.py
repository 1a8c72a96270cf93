"""Benchmark decontamination: find, and cut out, passages of test items in training texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.staging import staged
from recordsmith.llm.text import blocks
from recordsmith.llm.word_hashes import Words, sequences, words

WINDOW = 10  # words
PART_BYTES = 8_000_000  # text of test items indexed and broadcast at a time

# Letters, digits and everything beyond ASCII make up words; the rest divides them.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256)], np.uint8)
_RESULT = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class Windows(NamedTuple):
    """The different windows of one length: sorted hashes, where their words stand in the text, and their items."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # where the items of each window begin in `items`
    items: np.ndarray


class TestWindows(NamedTuple):
    """Windows of the test items by their length in words."""

    text: np.ndarray
    ids: list[str | None]
    lengths: dict[int, Windows]


def normalized(raw: bytes) -> list[bytes]:
    """The words of a text, lower-cased (A-Z) and without punctuation."""
    return raw.translate(_FOLDED.tobytes()).split()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    data = _FOLDED[data]
    return data, words(data, offsets, np.arange(256) != 32)


def windows_of(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> TestWindows:
    """Index the windows of (item id, text) rows; a shorter item is one window, one without words none."""
    parts, size, n_words = [(np.zeros(0, np.uint8), np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64), np.zeros(1, np.int64))], 0, 0
    for data, offsets in blocks(pa.array([text for _, text in items], pa.string())):
        data, own = _words(data, offsets)
        parts.append((data, own.hashes, own.starts + size, own.ends + size, own.bounds[1:] + n_words))
        size, n_words = size + len(data), n_words + len(own.hashes)
    text, *found = (np.concatenate(part) for part in zip(*parts, strict=True))
    found = Words(*found)
    sizes = np.diff(found.bounds)
    lengths = {}
    for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        own = np.flatnonzero(sizes >= window if length == window else sizes == length)
        counts = sizes[own] - length + 1
        item = np.repeat(own, counts)
        at = np.repeat(found.bounds[own], counts) + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashed = sequences(found.hashes, length)[at]
        order = np.lexsort((item, hashed))
        hashed, item, at = hashed[order], item[order], at[order]
        firsts = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]]))
        lengths[length] = Windows(hashed[firsts], found.starts[at[firsts]], found.ends[at[firsts] + length - 1],
                                  np.append(firsts, len(item)), item.astype(np.int32))
    return TestWindows(text, [item for item, _ in items], lengths)


def hits(data: np.ndarray, offsets: np.ndarray, test: TestWindows) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
    """For each text of a block its number of words, merged spans of words inside a test window, and the items found."""
    data, found = _words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
    spans: dict[int, list] = {}
    items: dict[int, set] = {}
    for length, windows in test.lengths.items():
        hashed = sequences(found.hashes, length)
        place = np.minimum(np.searchsorted(windows.hashes, hashed), len(windows.hashes) - 1)
        within = text[length - 1:] == text[:len(hashed)] if len(hashed) else np.zeros(0, bool)
        for i in np.flatnonzero(within & (windows.hashes[place] == hashed)).tolist():
            same = place[i]
            here = data[found.starts[i]:found.ends[i + length - 1]].tobytes().split()
            if here == test.text[windows.starts[same]:windows.ends[same]].tobytes().split():
                row = int(text[i])
                first = i - int(found.bounds[row])
                spans.setdefault(row, []).append((first, first + length))
                names = (test.ids[item] for item in windows.items[windows.firsts[same]:windows.firsts[same + 1]])
                items.setdefault(row, set()).update(name for name in names if name is not None)
    for row, n in enumerate(np.diff(found.bounds).tolist()):
        yield n, merged(spans.get(row, [])), items.get(row, set())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(text: Column, test: TestWindows, df: DataFrame) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(test)

    @F.arrow_udf(_RESULT)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        test = shared.value
        for texts in batches:
            counts, spans, items = [], [], []
            for block in blocks(texts):
                for n, found, names in hits(*block, test):
                    counts.append(n)
                    spans.append([{"first": a, "last": b} for a, b in found])
                    items.append(sorted(names))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))],
                names=["n_words", "spans", "items"])
    return scanned.asNondeterministic()(text)


def _parts(benchmark: DataFrame, part_bytes: int) -> int:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return -(-size // part_bytes) or 1


def matched(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
            part_bytes: int = PART_BYTES) -> DataFrame:
    """Documents with a struct `leak`: `n_words`, the `spans` of words inside test windows, and the `items` found.

    The test items are broadcast, `part_bytes` of text at a time; a larger set is
    worked through part by part with the documents staged in between, so memory
    stays the same. Null and empty texts have no words. Items without an id mark
    words but aren't listed. An existing column `leak` is replaced.
    """
    parts = _parts(benchmark, part_bytes)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    out = documents
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = _scan(F.col("text"), windows_of([tuple(r) for r in rows.toLocalIterator()], window), documents)
        if not part:
            out = documents.withColumn("leak", found)
        else:
            both = staged(out).withColumn("_leak", found)
            out = both.withColumn("leak", F.struct(
                F.col("leak.n_words").alias("n_words"), _union(F.concat("leak.spans", "_leak.spans")).alias("spans"),
                F.array_sort(F.array_union("leak.items", "_leak.items")).alias("items"))).drop("_leak")
    return out


def _union(spans: Column) -> Column:
    """Merge sorted-out spans of several parts inside Spark."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (span["first"] <= F.get(done, F.size(done) - 1)["last"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def n_hit(leak: Column) -> Column:
    """Words of a document that lie inside a test window."""
    return F.aggregate(leak["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def clean(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any word inside a test window, with their own columns."""
    packed = documents.select(F.struct("*").alias("document"), "text")
    return matched(packed, benchmark, window).where(F.size("leak.spans") == 0).select("document.*")
