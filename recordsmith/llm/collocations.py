"""Phrases that are more frequent than their parts suggest, counted in two passes over shards of the texts.

A phrase that is frequent in the whole corpus is frequent in at least one shard, at
a support lowered to that shard's share of the text. The first pass therefore mines
each shard by itself, completely, at half of that support. What it finds is added up
in a bitmap of fixed size: with what may have gone unnoticed, half of the support at
most, a phrase can only be frequent if the findings of all shards reach the other half.
The second pass counts these phrases in all shards. Their sums are exact, and a phrase
marked by chance is dropped for its sum. In a corpus far larger than the bitmap most
phrases are marked; the second pass then shuffles more, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.staging import staged
from recordsmith.llm.text import blocks
from recordsmith.llm.word_hashes import SLOTS, joined, marked, slot, words

SUPPORT = 100
LONGEST = 5  # words of a phrase
TOP = 2000  # phrases of each language
SHARD_BYTES = 20_000_000
COUNTED_BYTES = 6_000_000  # of text whose phrases are counted at once in the second pass
CHUNK = 1 << 16  # bits of the bitmap that are summed up together
TASK_BYTES = 100_000_000  # of text that a task of the second pass counts; the fewer tasks, the fewer sums are shuffled
TALLIED = 1_000_000  # different phrases that a task holds at once
BATCH_ROWS = 50_000  # that a task passes on at once

# Phrases end at . , ; : ! ? and at line breaks; words end at spaces and tabs, too.
_BREAKS = np.zeros(256, np.uint8)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_INSIDE = _BREAKS == 0
_INSIDE[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Shard(NamedTuple):
    """Words of many texts, each with its language and the piece of text it stands in."""

    hashes: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    langs: list[str]

    def phrase(self, at: int, n: int) -> str:
        return b" ".join(self.data[self.starts[at]:self.ends[at + n - 1]].tobytes().split()).decode()


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Shard]:
    """The texts of a task in shards of about `most` bytes."""
    parts, texts, size, pieces, langs = [], [], 0, 0, {}

    def shard() -> Shard:
        whole = Shard(*(np.concatenate(c) for c in zip(*parts, strict=True)), np.concatenate(texts), list(langs))
        parts.clear()
        texts.clear()
        langs.clear()
        return whole

    for batch in batches:
        names = iter(batch.column("lang").to_pylist())
        for data, offsets in blocks(batch.column("text")):
            data, n = _LOWER[data], len(offsets) - 1
            found = words(data, offsets, _INSIDE)
            code = np.array([langs.setdefault(next(names), len(langs)) for _ in range(n)], np.int32)
            text = np.repeat(np.arange(n), np.diff(found.bounds))
            piece = np.cumsum(_BREAKS[data], dtype=np.int64)[found.starts] + text + pieces
            parts.append((found.hashes, piece.astype(np.int32), code[text], (found.starts + size).astype(np.int32),
                          (found.ends + size).astype(np.int32)))
            texts.append(data)
            pieces, size = pieces + len(data) + n, size + len(data)
            if size >= most:
                yield shard()
                size = pieces = 0
    if parts:
        yield shard()


def _levels(shard: Shard, longest: int, chosen: Callable[[np.ndarray], np.ndarray]
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... words: their length, and the hash and place of every occurrence that `chosen` keeps.

    A phrase is only looked at where both shorter phrases in it were kept.
    """
    seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in shard.langs], np.uint64)
    hashes = joined(seeds[shard.lang], shard.hashes)
    at = np.arange(len(hashes))
    for n in range(1, longest + 1):
        kept = chosen(hashes)
        hashes, at = hashes[kept], at[kept]
        yield n, hashes, at
        if n == longest or not len(at):
            return
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        follows = follows[shard.piece[at[follows]] == shard.piece[at[follows] + n]]
        at = at[follows]
        hashes = joined(hashes[follows], shard.hashes[at + n])


def _mined(support: int, total: int, longest: int):
    """A function over texts: by how much the phrases of a shard exceed what they may have there unnoticed.

    The slots of phrases are packed, in rows of a `chunk` of the bitmap each.
    """
    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, SHARD_BYTES):
            # Below this in all shards, a phrase has less than half of the support.
            unnoticed = support // 2 * len(shard.data) // max(total, 1)

            def frequent(hashes: np.ndarray, least: int = unnoticed + 1) -> np.ndarray:
                if least <= 1:
                    return np.ones(len(hashes), bool)
                ordered = np.sort(hashes)
                again = np.unique(ordered[least - 1:][ordered[least - 1:] == ordered[:len(ordered) - least + 1]])
                if not len(again):
                    return np.zeros(len(hashes), bool)
                return again[np.minimum(np.searchsorted(again, hashes), len(again) - 1)] == hashes

            slots, over = [], []
            for _, hashes, _ in _levels(shard, longest, frequent):
                found, n = np.unique(hashes, return_counts=True)
                slots.append(slot(found).astype(np.int32))
                over.append((n - unnoticed).astype(np.int32))
            del shard, hashes, found, n  # before the next shard is read
            slots, over = np.concatenate(slots), np.concatenate(over)
            order = np.argsort(slots)
            slots, over = slots[order], over[order]
            ends = np.searchsorted(slots, np.arange(1, SLOTS // CHUNK + 1) * CHUNK)
            rows = [(i, (slots[a:b] % CHUNK).astype(np.uint16).tobytes(), over[a:b].tobytes())
                    for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if b > a]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["chunk", "slots", "over"])
    return mined


def _frequent(least: int):
    """A function over the rows of all shards, sorted by chunk: a bit for each slot whose sum reaches `least`."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(CHUNK, np.int64)

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([last]), pa.array([np.packbits(total >= least, bitorder="little").tobytes()])],
                                              names=["chunk", "bits"])

        for batch in batches:
            for chunk, slots, over in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if chunk != last:
                    if last is not None:
                        yield bits()
                    last, total = chunk, np.zeros(CHUNK, np.int64)
                np.add.at(total, np.frombuffer(slots, np.uint16), np.frombuffer(over, np.int32))
        if last is not None:
            yield bits()
    return frequent


def candidates(texts: DataFrame, support: int, total: int, longest: int) -> np.ndarray:
    """A bitmap with the slots of all phrases that can reach the support."""
    mined = texts.mapInArrow(_mined(support, total, longest), "chunk long, slots binary, over binary")
    rows = mined.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        _frequent(support - support // 2), "chunk long, bits binary").toArrow()
    bits = np.zeros((SLOTS // CHUNK, CHUNK // 8), np.uint8)
    for chunk, found in zip(rows["chunk"].to_pylist(), rows["bits"], strict=True):
        bits[chunk] = np.frombuffer(found.as_py(), np.uint8)
    return bits.ravel()


class _Tally:
    """Sums of phrases over the shards of a task; each phrase is spelled out once."""

    def __init__(self) -> None:
        self.known = np.zeros(0, np.uint64)  # in order
        self.place = np.zeros(0, np.int64)  # of each known phrase in `n` and `names`
        self.n = np.zeros(0, np.int64)
        self.names: list[pa.RecordBatch] = []

    def add(self, shard: Shard, size: int, hashes: np.ndarray, at: np.ndarray) -> None:
        """Count the occurrences of phrases of `size` words, given by hash and place."""
        hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
        found = np.searchsorted(self.known, hashes)
        old = found < len(self.known)
        old[old] = self.known[found[old]] == hashes[old]
        self.n[self.place[found[old]]] += n[old]
        hashes, at, n = hashes[~old], at[first[~old]], n[~old]
        for i in range(0, len(at), BATCH_ROWS):
            places = at[i:i + BATCH_ROWS]
            self.names.append(pa.RecordBatch.from_arrays([
                pa.array([shard.langs[lang] for lang in shard.lang[places]], pa.string()),
                pa.array([shard.phrase(place, size) for place in places.tolist()], pa.string())], names=["lang", "phrase"]))
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.place = np.concatenate([self.place, len(self.n) + np.arange(len(hashes))])[order]
        self.n = np.concatenate([self.n, n])

    def rows(self) -> Iterator[pa.RecordBatch]:
        start = 0
        for names in self.names:
            yield names.append_column("n", pa.array(self.n[start:start + len(names)]))
            start += len(names)


def _counted(bits, longest: int):
    """A function over texts: (lang, phrase, n) of all marked phrases of a task, and the number of words as phrase ''.

    A task with more than `TALLIED` different phrases passes them on in several parts.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for shard in _shards(batches, COUNTED_BYTES):
            total = np.bincount(shard.lang, minlength=len(shard.langs))
            yield pa.RecordBatch.from_arrays([pa.array(shard.langs, pa.string()), pa.array([""] * len(total), pa.string()), pa.array(total, pa.int64())],
                                             names=["lang", "phrase", "n"])
            for size, hashes, at in _levels(shard, longest, lambda hashes: marked(bits.value, slot(hashes))):
                tally.add(shard, size, hashes, at)
            del shard, hashes, at  # before the next shard is read
            if len(tally.n) >= TALLIED:
                yield from tally.rows()
                tally = _Tally()
        yield from tally.rows()
    return counted


def phrase_counts(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to `longest` words that occur `support` times, and of all words as phrase ''."""
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def tasks(size: int) -> DataFrame:
        """The texts with small input splits read together, which makes larger shards."""
        return texts.coalesce(max(context.defaultParallelism, total // size + 1))

    bits = context.broadcast(candidates(tasks(SHARD_BYTES), support, total, longest))
    counts = tasks(TASK_BYTES).mapInArrow(_counted(bits, longest), "lang string, phrase string, n long")
    return (counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= support) | (F.col("phrase") == "")))


def collocations(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST, share: int = 100,
                 top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the `top` phrases of each language.

    Phrases have 2 to `longest` words, stay within a piece of text between punctuation
    marks, and occur `support` times or more (`a`). Cut in two, a phrase is as strong
    as 1000 * a * n / (l * r), rounded down: how much more often its parts, which occur
    `l` and `r` times, meet than they would by chance among `n` words. The weakest cut
    counts, of equal ones the first. A phrase is left out if one that is a word longer
    has `share` percent of its occurrences or more.

    A-Z are lower-cased. A null language counts as `und`, a null text as empty. Rows
    are counted one by one, also where they are repeated. Equal scores go by `a`, then
    by the phrase in byte order.
    """
    counts = staged(phrase_counts(documents, support, longest))
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    longer = phrases.where(size > 2).select(
        "lang", F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("part"), "n")
    longer = longer.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longer"))
    alone = phrases.where(size > 1).join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))
    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
    parts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    others = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    every = counts.where("phrase = ''").select("lang", F.col("n"))
    # Both products may pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("cast(cast(a as decimal(19,0)) * cast(n as decimal(15,0)) * cast(1000 as decimal(4,0)) as decimal(38,0))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    scored = (cuts.join(parts, ["lang", "left"]).join(others, ["lang", "right"]).join(every, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
