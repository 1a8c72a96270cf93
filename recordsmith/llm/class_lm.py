"""Class-based bigram language model: words are put into classes, and classes follow one another.

The probability of a word is that of its class after the class of the word
before, times that of the word within its class. Classes are formed by exchange:
the most frequent words are placed one by one, in rounds, until none moves. Then
every other word of the corpus goes to the class that makes its neighbours
likeliest. Words are known by 64-bit hashes. Tasks hold the frequent ones in sorted
arrays of bounded length; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.staging import staged
from recordsmith.llm.text import blocks
from recordsmith.llm.word_hashes import mixed, words

CLASSES = 48
FIRST_PLACED = 3072  # most frequent words, which are placed one by one
FREQUENT = 1_000_000  # words that every task holds when texts are scored
ENDINGS = 256  # groups of endings, which tell the class of unseen words
BLOCK_TOKENS = 3_000_000  # that a task counts before passing them on
PRIOR = 50.0  # weight of a class's overall share in what follows a class
UNKNOWN = 2 * CLASSES  # neighbour whose class isn't known yet
END = np.uint64(1)  # the end of a text
_MOST = (1 << 63) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False


class Tokens(NamedTuple):
    """Lower-cased (A-Z) words of many texts, each text closed by its end."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray  # where each text begins, and the number of tokens


class Placed(NamedTuple):
    """Words in the order of their hashes."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return np.where(self.hashes[at] == hashes, at, -1) if len(self.hashes) else np.full(len(hashes), -1)

    def class_of(self, hashes: np.ndarray) -> np.ndarray:
        at = self.find(hashes)
        return np.where(at >= 0, self.classes[at], -1) if len(self.hashes) else at


class ClassModel(NamedTuple):
    """What every task needs for scoring."""

    frequent: Placed
    endings: np.ndarray  # classes of unseen words
    follows: np.ndarray  # log10 probability of a class (column) after a class (row)
    size: np.ndarray  # log10 of the tokens of a class, and one
    unseen: np.ndarray  # log10 of the tokens of a class set aside for unseen words
    discount: float


def tokens(texts: pa.Array) -> Iterator[Tokens]:
    """The tokens of consecutive texts, in blocks."""
    for data, offsets in blocks(texts):
        data = _LOWER[data]
        found = words(data, offsets, _INSIDE)
        n = len(offsets) - 1
        ends = found.bounds[1:] + np.arange(n)
        place = np.ones(len(found.hashes) + n, bool)
        place[ends] = False
        hashes, endings = np.full(len(place), END), np.zeros(len(place), np.int64)
        hashes[place] = found.hashes
        last = np.zeros(len(found.hashes), np.uint64)
        for i in range(1, 4):  # the last three bytes
            last = last * np.uint64(257) + np.where(found.ends - i >= found.starts, data[np.maximum(found.ends - i, 0)], 0).astype(np.uint64)
        endings[place] = (mixed(last) % np.uint64(ENDINGS)).astype(np.int64)
        yield Tokens(hashes, endings, np.concatenate([[0], ends + 1]))


def _corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """The tokens of a task in larger blocks."""
    held: list[Tokens] = []

    def block() -> Tokens:
        sizes = np.concatenate([np.diff(t.bounds) for t in held])
        found = Tokens(np.concatenate([t.hashes for t in held]), np.concatenate([t.endings for t in held]),
                       np.concatenate([[0], np.cumsum(sizes)]))
        held.clear()
        return found

    for batch in batches:
        for found in tokens(batch.column("text")):
            held.append(found)
            if sum(len(t.hashes) for t in held) >= BLOCK_TOKENS:
                yield block()
    if held:
        yield block()


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _before(block: Tokens, values: np.ndarray) -> np.ndarray:
    """The value of the token before each; a text begins after the end of another."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[block.bounds[:-1]] = values[block.bounds[1:] - 1]
    return before


def _after(block: Tokens, values: np.ndarray) -> np.ndarray:
    after = np.empty_like(values)
    after[:-1] = values[1:]
    after[block.bounds[1:] - 1] = values[block.bounds[:-1]]
    return after


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _corpus(batches):
        found, first, n = np.unique(block.hashes, return_index=True, return_counts=True)
        yield _batch(word=found.view(np.int64), ending=block.endings[first], n=n)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, ending, n) of every token of the corpus."""
    return (documents.select("text").mapInArrow(_count_words, "word long, ending long, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 15) -> np.ndarray:
    """Put each place into the class that makes the corpus likeliest, in turns, until none moves.

    `pairs` counts how often a place (column) follows a place (row).
    """
    def part(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    total = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-total, kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for w in order[total[order] > 0]:
            old, own = of[w], pairs[w, w]
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table.sum(1), table.sum(0)
            joined = after + before + own
            gain = (part(table + after) - part(table)).sum(1) + (part(table.T + before) - part(table.T)).sum(1)
            corner = np.diagonal(table)
            gain += part(corner + joined) + part(corner) - part(corner + after) - part(corner + before)
            gain -= part(rows + after.sum() + own) - part(rows) + part(columns + before.sum() + own) - part(columns)
            best = int(np.argmax(gain))
            new = best if gain[best] > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[w] = new
            moved += new != old
        if not moved:
            break
    return of


def _neighbours(top: np.ndarray):
    """A function over texts: how often the words `top` follow each other, as packed rows of a table."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Placed(top, top, top)
        table = np.zeros(len(top) ** 2, np.int32)
        for block in _corpus(batches):
            at = known.find(block.hashes)
            before = _before(block, at)
            both = (at >= 0) & (before >= 0)
            table += np.bincount(before[both] * len(top) + at[both], minlength=len(table)).astype(np.int32)
        for first in range(0, len(table), 64 * len(top)):
            part = table[first:first + 64 * len(top)]
            at = np.flatnonzero(part)
            yield _batch(first=np.array([first]), at=pa.array([at.astype(np.int32).tobytes()]), n=pa.array([part[at].tobytes()]))
    return counted


def _summed(size: int):
    """A function over packed rows sorted by `first`: their sums."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(0, np.int64)

        def packed() -> pa.RecordBatch:
            at = np.flatnonzero(total)
            return _batch(first=np.array([last]), at=pa.array([at.astype(np.int32).tobytes()]), n=pa.array([total[at].tobytes()]))

        for batch in batches:
            for first, at, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if first != last:
                    if last is not None:
                        yield packed()
                    last, total = first, np.zeros(size, np.int64)
                total[np.frombuffer(at, np.int32)] += np.frombuffer(n, np.int32)
        if last is not None:
            yield packed()
    return summed


def neighbours(documents: DataFrame, top: np.ndarray) -> np.ndarray:
    """How often each of the words `top`, sorted hashes, is followed by each."""
    packed = "first long, at binary, n binary"
    rows = documents.select("text").mapInArrow(_neighbours(top), packed)
    rows = rows.repartition("first").sortWithinPartitions("first").mapInArrow(_summed(64 * len(top)), packed).toArrow()
    table = np.zeros(len(top) ** 2)
    for first, at, n in zip(*(c.to_pylist() for c in rows.columns), strict=True):
        table[first + np.frombuffer(at, np.int32)] = np.frombuffer(n, np.int64)
    return table.reshape(len(top), -1)


def _contexts(shared):
    """A function over texts: for every word that isn't placed yet, how often it stands beside which class."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _corpus(batches):
            of = shared.value.class_of(block.hashes)
            new = of < 0
            before, after = _before(block, of)[new], _after(block, of)[new]
            hashes, first, word = np.unique(block.hashes[new], return_index=True, return_inverse=True)
            if not len(hashes):
                continue
            # Every occurrence has one entry for the word before it, known or not.
            slots = np.concatenate([np.where(before >= 0, before, UNKNOWN), after[after >= 0] + CLASSES])
            code, n = np.unique(np.concatenate([word, word[after >= 0]]) * (UNKNOWN + 1) + slots, return_counts=True)
            ends = np.searchsorted(code, np.arange(len(hashes) + 1) * (UNKNOWN + 1)).astype(np.int32)
            near = pa.ListArray.from_arrays(pa.array(ends), pa.array((n * 128 + code % (UNKNOWN + 1)).astype(np.int32)))
            yield _batch(word=hashes.view(np.int64), ending=block.endings[new][first], near=near)
    return found


def _chosen(table: np.ndarray, endings: np.ndarray):
    """A function over words with their neighbours, sorted by word: the likeliest class of each, given how often classes follow each other."""
    log = np.log(table + 0.5)
    after_class = log - np.log(table.sum(1, keepdims=True) + 0.5 * CLASSES)
    before_class = log - np.log(table.sum(0) + 0.5 * CLASSES)
    share = (endings.sum(0) + 1) / (endings.sum() + CLASSES)
    by_ending = np.log((endings + share) / (endings.sum(1, keepdims=True) + 1))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, UNKNOWN + 1))

        def placed(word: np.ndarray, ending: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
            before, after = seen[:, :CLASSES], seen[:, CLASSES:UNKNOWN]
            best = (after @ after_class.T + before @ before_class + by_ending[ending]).argmax(1)
            return _batch(word=word, ending=ending, **{"class": best}, n=(before.sum(1) + seen[:, UNKNOWN]).astype(np.int64))

        for batch in batches:
            near = batch.column("near")
            row = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
            n, slot = np.divmod(near.flatten().to_numpy(), 128)
            word = np.concatenate([held[0], batch.column("word").to_numpy()])
            ending = np.concatenate([held[1], batch.column("ending").to_numpy()])
            new = np.concatenate([[True], word[1:] != word[:-1]])
            of = np.cumsum(new) - 1  # a word comes in one row for each block of the corpus
            seen = np.bincount(of[len(held[0]):][row] * (UNKNOWN + 1) + slot, n, (of[-1] + 1) * (UNKNOWN + 1)).reshape(-1, UNKNOWN + 1)
            seen[:len(held[0])] += held[2]
            word, ending = word[new], ending[new]
            yield placed(word[:-1], ending[:-1], seen[:-1])
            held = word[-1:], ending[-1:], seen[-1:]
        if len(held[0]):
            yield placed(*held)
    return chosen


def frequent_words(placed: DataFrame) -> Placed:
    """The words that every task can hold; the end of a text is among them, because every text begins after one."""
    top = placed.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(FREQUENT).select("word", "n", "class").toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Placed(hashes[order], top["n"].to_numpy()[order], top["class"].to_numpy()[order].astype(np.int8))


def _other_words(placed: DataFrame, frequent: Placed) -> DataFrame:
    """(word, n, class) of the words that aren't held, and of some that are as rare."""
    held = frequent.counts[frequent.hashes != END]
    return placed.where(F.col("n") <= (int(held.min()) if len(held) else _MOST)).select("word", "n", "class")


_PAIR = "word long, of int, other long, other_of int, first boolean, n long"


def _pairs(shared):
    """A function over texts: how often classes follow each other, and each pair of neighbours of which one isn't held.

    `word` is one that isn't held, and `first` tells whether it stands first. A
    neighbour is named by its class if it is held.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES ** 2, np.int64)
        for block in _corpus(batches):
            of = shared.value.class_of(block.hashes).astype(np.int32)
            before, word = _before(block, of), block.hashes.view(np.int64)
            held = (of >= 0) & (before >= 0)
            table += np.bincount(before[held] * CLASSES + of[held], minlength=len(table))
            of, before, word, previous = of[~held], before[~held], word[~held], _before(block, word)[~held]
            first = of >= 0
            rare, other_of = np.where(first, previous, word), np.where(first, of, before)
            # A held neighbour needs no look-up; the rare word in its place spreads these rows.
            yield _batch(word=rare, of=np.full(len(rare), -1, np.int32), other=np.where(other_of >= 0, rare, previous),
                         other_of=other_of, first=first, n=np.ones(len(rare), np.int64))
        at = np.flatnonzero(table)
        nothing = np.zeros(len(at), np.int64)
        yield _batch(word=nothing, of=(at % CLASSES).astype(np.int32), other=nothing, other_of=(at // CLASSES).astype(np.int32),
                     first=np.zeros(len(at), bool), n=table[at])
    return found


def transitions(documents: DataFrame, placed: DataFrame, frequent: Placed) -> np.ndarray:
    """How often each class (column) follows each (row), over all neighbours in the corpus."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)
    others = _other_words(placed, frequent)
    of = F.when(F.col("of") >= 0, F.col("of")).otherwise(F.col("class"))
    other_of = F.when(F.col("other_of") >= 0, F.col("other_of")).otherwise(F.col("other_class"))
    rows = (documents.select("text").mapInArrow(_pairs(shared), _PAIR)
            .join(others.select("word", "class"), "word", "left")
            .join(others.select(F.col("word").alias("other"), F.col("class").alias("other_class")), "other", "left")
            .select(F.when(F.col("first"), of).otherwise(other_of).alias("row"), F.when(F.col("first"), other_of).otherwise(of).alias("column"), "n"))
    table = np.zeros((CLASSES, CLASSES))
    for row, column, n in rows.groupBy("row", "column").agg(F.sum("n")).collect():
        table[row, column] = n
    return table


def place_words(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(word, ending, n, class) of every word of the corpus, and how often each class follows each."""
    spark = documents.sparkSession
    top = word_counts(documents).orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(FIRST_PLACED).toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, counts, ending = hashes[order], top["n"].to_numpy()[order], top["ending"].to_numpy()[order]
    pairs = neighbours(documents, hashes) if len(hashes) else np.zeros((0, 0))
    of = exchange(pairs)
    member = np.eye(CLASSES)[of]
    table = member.T @ pairs @ member
    endings = np.zeros((ENDINGS, CLASSES))
    np.add.at(endings, (ending, of), hashes != END)
    shared = spark.sparkContext.broadcast(Placed(hashes, counts, of))
    near = documents.select("text").mapInArrow(_contexts(shared), "word long, ending long, near array<int>")
    near = near.repartition("word").sortWithinPartitions("word")
    found = staged(near.mapInArrow(_chosen(table, endings), "word long, ending long, class long, n long"))
    columns = _batch(word=hashes.view(np.int64), ending=ending, **{"class": of}, n=counts)
    first = spark.createDataFrame(pa.Table.from_batches([columns]), "word long, ending long, class long, n long")
    placed = found.unionByName(first)
    return placed, transitions(documents, placed, frequent_words(placed))


def fit(documents: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the corpus `documents`, and (word, ending, n, class) of all its words."""
    words_, table = place_words(documents)
    distinct = np.zeros((ENDINGS, CLASSES))
    for ending, of, n in words_.groupBy("ending", "class").count().collect():
        distinct[ending, of] = n
    once, twice = words_.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    size = np.zeros(CLASSES)
    for of, n in words_.groupBy("class").agg(F.sum("n")).collect():
        size[of] = n
    share = (size + 1) / (size.sum() + CLASSES)
    follows = (table + PRIOR * share) / (table.sum(1, keepdims=True) + PRIOR)
    return ClassModel(frequent_words(words_), (distinct + distinct.sum(0) / (distinct.sum() + 1)).argmax(1), np.log10(follows),
                      np.log10(size + 1), np.log10(discount * distinct.sum(0) + 1), discount), words_


_ROW = ("row long, doc_id long, position long, word long, before int, after int, guess int, "
        "n_tokens long, n_known long, base double, score double")


def _score(model: ClassModel, df: DataFrame):
    """One row per document with what frequent words tell, and one for each other word with the classes beside it.

    A class is -1 where the word beside is not frequent either.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            ids, doc_ids = batch.column("row").to_numpy(), batch.column("doc_id")
            for block in tokens(batch.column("text")):
                n = len(block.bounds) - 1
                row, ids = ids[:n], ids[n:]
                doc_id, doc_ids = doc_ids[:n], doc_ids[n:]
                at = model.frequent.find(block.hashes)
                known = at >= 0
                of = np.where(known, model.frequent.classes[at], -1) if len(model.frequent.hashes) else at
                count = np.where(known, model.frequent.counts[at], 0) if len(model.frequent.hashes) else np.zeros(len(at))
                before, after = _before(block, of), _after(block, of)
                # A text begins after an end, and nothing follows its own end.
                after[block.bounds[1:] - 1] = -1
                score = np.where(known, np.log10(np.maximum(count - model.discount, 0.1)) - model.size[of], 0)
                score += np.where(known & (before >= 0), model.follows[before, of], 0)
                starts = block.bounds[:-1]
                sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), np.where(known, np.log10(count + 1), 0), score)]
                nothing = np.zeros(n, np.int32)
                # Rows of documents meet no word; hashes of their numbers spread them over all partitions.
                yield _batch(row=row, doc_id=doc_id, position=np.full(n, -1), word=mixed(row.astype(np.uint64)).view(np.int64), before=nothing,
                             after=nothing, guess=nothing, n_tokens=np.diff(block.bounds), n_known=sums[0], base=sums[1], score=sums[2])
                others = np.flatnonzero(~known)
                text = np.searchsorted(block.bounds, others, side="right") - 1
                none = np.zeros(len(others), np.int64)
                yield _batch(row=row[text], doc_id=pa.nulls(len(others), pa.int64()), position=others, word=block.hashes[others].view(np.int64),
                             before=before[others].astype(np.int32), after=after[others].astype(np.int32),
                             guess=model.endings[block.endings[others]].astype(np.int32), n_tokens=none, n_known=none,
                             base=none.astype(float), score=none.astype(float))
    return scored


def _looked_up(values: np.ndarray, place: Column) -> Column:
    return F.get(F.split(F.lit(" ".join(map(repr, values.ravel().tolist()))), " ").cast("array<double>"), place.cast("int"))


def scores(documents: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document, one row for each.

    The model learns from the documents for which `learn` holds. `score` is its
    log10 probability of the text, `base_score` that of word frequencies with one
    added to each; both know one kind of unseen word. Null and empty texts consist
    of their end. Rows that share an id, or have none, are scored one by one. With
    nothing to learn from, all words are unseen.
    """
    model, known = fit(documents.where(learn))
    n, v = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        _score(model, documents), _ROW)
    others = _other_words(known, model.frequent)
    is_word = F.col("position") >= 0
    count = F.when(is_word, F.coalesce("n", F.lit(0))).otherwise(0)
    found = rows.join(others, "word", "left").withColumn("class", F.coalesce("class", "guess"))
    found = found.withColumn("before", F.when(F.col("before") >= 0, F.col("before")).otherwise(
        F.lag("class").over(Window.partitionBy("row").orderBy("position"))))
    word = (F.when(count > 0, F.log10(F.greatest(count - model.discount, F.lit(0.1)))).otherwise(_looked_up(model.unseen, F.col("class")))
            - _looked_up(model.size, F.col("class")) + _looked_up(model.follows, F.col("before") * CLASSES + F.col("class"))
            + F.when(F.col("after") >= 0, _looked_up(model.follows, F.col("class") * CLASSES + F.col("after"))).otherwise(0))
    total = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + (count > 0).cast("long")).alias("n_known"),
        F.sum(F.col("base") + F.log10(count + 1)).alias("base"),
        F.sum(F.col("score") + F.when(is_word, word).otherwise(0)).alias("score"))
    return total.select(
        "doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"), "score")
