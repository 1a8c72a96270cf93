"""Passages that repeat earlier text, by relative Lempel-Ziv parsing.

Documents are taken in blocks. A block is a reference: its index knows the first
place of every window of words in it. The indexes of all blocks are merged by
window, which tells for every document where its words have stood before, without
holding each document against each block in turn. A document is then parsed
greedily: a factor starts at the first window with an earlier place and goes on as
long as the words go on there. The windows that reach over the end of a factor are
looked up like any other, so nothing is lost at a boundary.

Only windows that can repeat are indexed. Each window has an anchor, the sequence
of a few words in it with the least hash. Equal windows have equal anchors, so an
anchor that occurs once in the corpus rules out all windows around it. Anchors that
occur again are marked in a bitmap of fixed size; a bit set by chance costs some
work and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.staging import staged
from recordsmith.llm.text import blocks, raw_texts
from recordsmith.llm.word_hashes import bitmap, marked, mixed, sequences, slot, words

WINDOW = 20  # words
ANCHOR = 8  # words
BLOCK_WORDS = 1_000_000  # that a task indexes at once, in about 150 MB
BUCKET_WINDOWS = 1_000_000  # that one step of merging holds
OFTEN = 10_000  # occurrences from which an anchor's windows are spread over all buckets
NO_ID = (1 << 63) - 1  # documents without an id come last

_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False


class Reference(NamedTuple):
    """The words of a block of documents, and the document of each."""

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray  # place of each word within its document
    doc: np.ndarray
    copy: np.ndarray


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[Reference]:
    hashes, counts, doc, copy, held = [], [], [], [], 0

    def block() -> Reference:
        sizes = np.concatenate(counts)
        row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        start = np.arange(len(row), dtype=np.int32) - np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
        return Reference(np.concatenate(hashes), row, start, np.concatenate(doc), np.concatenate(copy))

    for batch in batches:
        first = 0
        for data, offsets in blocks(batch.column("text")):
            found = words(data, offsets, _INSIDE)
            n = len(offsets) - 1
            hashes.append(found.hashes)
            counts.append(np.diff(found.bounds))
            doc.append(batch.column("doc").slice(first, n).to_numpy())
            copy.append(batch.column("copy").slice(first, n).to_numpy())
            first, held = first + n, held + len(found.hashes)
            if held >= BLOCK_WORDS:
                yield block()
                hashes, counts, doc, copy, held = [], [], [], [], 0
    if hashes:
        yield block()


def _over(values: np.ndarray, n: int, of) -> np.ndarray:
    """`of` (minimum or maximum) over each `n` neighbours."""
    size = 1
    while size < n:
        step = min(size, n - size)
        values, size = of(values[:-step], values[step:]), size + step
    return values


def _windows(block: Reference, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the block's windows, their anchors, and the anchors once for each place where one stands."""
    if len(block.hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    short = sequences(block.hashes, anchor)
    wide = window - anchor + 1
    least = _over(short, wide, np.minimum)
    whole = block.row[window - 1:] == block.row[:len(least)]
    # A short sequence is an anchor if it is the least of any window around it.
    chosen = np.concatenate([np.zeros(wide - 1, np.uint64), np.where(whole, least, 0), np.zeros(wide - 1, np.uint64)])
    return np.flatnonzero(whole), least[whole], short[short == _over(chosen, wide, np.maximum)]


def _anchors(window: int, anchor: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _references(batches):
            slots, n = np.unique(slot(_windows(block, window, anchor)[2]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], names=["slot", "n"])
    return found


class Places(NamedTuple):
    """Where windows stand, in the order of the corpus if sorted by the fields in turn."""

    doc: np.ndarray
    start: np.ndarray
    copy: np.ndarray

    def at(self, places: np.ndarray) -> Places:
        return Places(*(field[places] for field in self))


def _sources(hashed: np.ndarray, places: Places) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each window, and for every place that of its own window; both as positions in `places`."""
    order = np.lexsort((places.copy, places.start, places.doc, hashed))
    new = np.ones(len(order), bool)
    new[1:] = hashed[order][1:] != hashed[order][:-1]
    source = np.empty(len(order), np.int64)
    source[order] = order[new][np.cumsum(new) - 1]
    return order[new], source


_STRETCH = "doc long, copy int, start int, windows int, source long, source_start int"
_STRETCHES = np.dtype([("doc", "i8"), ("copy", "i4"), ("start", "i4"), ("windows", "i4"), ("source", "i8"), ("source_start", "i4")])


def _stretches(places: Places, sources: Places) -> np.ndarray:
    """Windows that stand earlier, in stretches that go on at their source."""
    # Rows that share both id and text are one document, so neither repeats the other.
    later = np.flatnonzero((places.doc != sources.doc) | (places.start != sources.start) | (places.copy != sources.copy))
    later = later[np.lexsort((places.start[later], places.copy[later], places.doc[later]))]
    places, sources = places.at(later), sources.at(later)
    goes_on = ((np.diff(places.start) == 1) & (np.diff(sources.start) == 1) & (np.diff(places.doc) == 0)
               & (np.diff(places.copy) == 0) & (np.diff(sources.doc) == 0))
    first = np.flatnonzero(np.concatenate([[True], ~goes_on])) if len(later) else later
    found = np.empty(len(first), _STRETCHES)
    found["windows"] = np.diff(np.append(first, len(later)))
    for name, values in (("doc", places.doc), ("copy", places.copy), ("start", places.start),
                         ("source", sources.doc), ("source_start", sources.start)):
        found[name] = values[first]
    return found


_INDEX = "bucket long, window binary, doc binary, start binary, copy binary, known binary"


def _indexed(again, often, buckets: int, window: int, anchor: int):
    """A function over documents: the index of each block, divided into buckets by window.

    It holds the first place of every window; the others, which repeat it within the
    block, are `known` already.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _references(batches):
            at, anchors, _ = _windows(block, window, anchor)
            chosen = marked(again.value, slot(anchors))
            at, anchors = at[chosen], anchors[chosen]
            if not len(at):
                continue
            hashed = sequences(block.hashes, window)[at]
            places = Places(block.doc[block.row[at]], block.start[at].astype(np.int32), block.copy[block.row[at]])
            first, source = _sources(hashed, places)
            known = _stretches(places, places.at(source))
            # Neighbours share an anchor and stay together, unless too many windows have it.
            bucket = mixed(np.where(marked(often.value, slot(anchors)), hashed, anchors)) % np.uint64(buckets)
            first = np.sort(first)
            first = first[np.argsort(bucket[first], kind="stable")]
            rows = []
            for part in np.split(first, np.flatnonzero(np.diff(bucket[first])) + 1):
                # Differences between neighbours are mostly 0 or 1, which takes little space.
                doc, start, copy = (np.diff(field[part], prepend=field.dtype.type(0)).tobytes() for field in places)
                rows.append((int(bucket[part[0]]), hashed[part].tobytes(), doc, start, copy, b""))
            for i, part in enumerate(np.array_split(known, len(known) // 10_000 + 1)):
                rows.append((i % buckets, b"", b"", b"", b"", part.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             names=[c.split()[0] for c in _INDEX.split(", ")])
    return found


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the indexes of all blocks, bucket by bucket: windows that stand earlier in another block."""
    held: list[tuple] = []

    def bucket() -> pa.RecordBatch:
        hashed = np.concatenate([np.frombuffer(w, np.uint64) for w, *_ in held])
        places = Places(*(np.concatenate([np.cumsum(np.frombuffer(row[i], kind), dtype=kind) for row in held])
                          for i, kind in ((1, np.int64), (2, np.int32), (3, np.int32))))
        return _batch(_stretches(places, places.at(_sources(hashed, places)[1])))

    last = None
    for batch in batches:
        for number, *row, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if known:
                yield _batch(np.frombuffer(known, _STRETCHES))
                continue
            if held and number != last:
                yield bucket()
                held.clear()
            last = number
            held.append(tuple(row))
    if held:
        yield bucket()


def _batch(stretches: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(stretches[name])) for name in _STRETCHES.names],
                                      names=list(_STRETCHES.names))


def repeated_stretches(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc, copy, start, windows, source, source_start): neighbouring windows of words that stand earlier in the corpus.

    `source` and `source_start` are the first place of the first of them, where the
    others follow. `doc` and `copy` name a document: see `_keyed`.
    """
    context = documents.sparkSession.sparkContext
    texts = _keyed(documents).select("doc", "copy", "text")
    slots = staged(texts.mapInArrow(_anchors(window, anchor), "slot long, n long").groupBy("slot")
                   .agg(F.sum("n").alias("n")).where("n > 1"))
    again, often = (context.broadcast(bitmap(slots.where(F.col("n") > least).select("slot"))) for least in (1, OFTEN))
    occurrences = slots.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = occurrences * (window - anchor + 1) // BUCKET_WINDOWS + 1
    index = texts.mapInArrow(_indexed(again, often, buckets, window, anchor), _INDEX)
    return index.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_merged, _STRETCH)


def _keyed(documents: DataFrame) -> DataFrame:
    """Add `doc`, the id, and `copy`, a hash of the text that tells rows with the same id apart."""
    return documents.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "copy": F.hash("text")})


def factors(found: np.ndarray, window: int) -> np.ndarray:
    """The factors of one document from its stretches: those that follow one another at the source are joined."""
    found = np.unique(found)
    ends = found["start"] + found["windows"]
    goes_on = ((found["start"][1:] == ends[:-1]) & (found["source"][1:] == found["source"][:-1])
               & (found["source_start"][1:] == (found["source_start"] + found["windows"])[:-1]))
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    joined = found[first]
    joined["windows"] = np.add.reduceat(found["windows"], first) + window - 1
    return joined


_PARSED = ("struct<n_words: long, n_removed: long, kept: string, "
           "factors: array<struct<start: int, words: int, source: long, source_start: int>>>")


_FOUND = np.dtype([("start", "i4"), ("windows", "i4"), ("source", "i8"), ("source_start", "i4")])


def _parsed(text: Column, found: Column, window: int) -> Column:
    @F.arrow_udf(_PARSED)
    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            rows = []
            for raw, stretches in zip(raw_texts(texts), lists, strict=True):
                all_words = kept = raw.split()
                parts = []
                if stretches.is_valid:
                    places = np.empty(len(stretches.values), _FOUND)
                    for i, name in enumerate(_FOUND.names):
                        places[name] = stretches.values.field(i).to_numpy()
                    parts = factors(places, window).tolist()
                    keep = np.ones(len(all_words), bool)
                    for start, n, *_ in parts:
                        keep[start:start + n] = False
                    kept = [all_words[i] for i in np.flatnonzero(keep)]
                rows.append({"n_words": len(all_words), "n_removed": len(all_words) - len(kept), "kept": b" ".join(kept).decode(),
                             "factors": [{"start": start, "words": n, "source": None if source == NO_ID else source,
                                          "source_start": place} for start, n, source, place in parts]})
            yield pa.array(rows, _TYPE)
    return parse(text, found)


_TYPE = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("factors", pa.list_(pa.struct(
    [("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())])))])


def parsed(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, factors) for every document row.

    A word is removed if it lies in a window of `window` words that also stands
    earlier: in a document with a smaller id, or further up in the same one.
    `kept` are the words left, joined by spaces; `factors` tell where the removed
    passages are and where they come from. Windows are judged on the texts as given.

    Null, empty and short texts lose nothing. Documents without an id come last.
    Rows with the same id and the same text are one document, so neither repeats
    the other; with different texts, a hash of the text decides where both have the
    same words at the same place. Words are compared by 64-bit hashes of windows.
    """
    found = repeated_stretches(documents, window, anchor).groupBy("doc", "copy").agg(
        F.collect_list(F.struct("start", "windows", "source", "source_start")).alias("found"))
    texts = _keyed(documents).select("doc_id", "text", "doc", "copy").join(found, ["doc", "copy"], "left")
    return texts.select("doc_id", _parsed(F.col("text"), F.col("found"), window).alias("p")).select("doc_id", "p.*")
