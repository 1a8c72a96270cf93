"""Rare words that are one edit away from a far more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.text import one_edit_apart

LEAST_LENGTH = 5
TIMES = 100


def _shortened(word: str) -> Column:
    """Hashes of the word and of the word without each of its characters; words one edit apart share one."""
    size = F.char_length(word)
    return F.array_distinct(F.transform(F.sequence(F.lit(0), size), lambda i: F.xxhash64(F.concat(
        F.substring(word, F.lit(1), i - 1), F.when(i == 0, F.col(word)).otherwise(F.substring(word, i + 1, size))))))


def misspellings(counts: DataFrame, times: int = TIMES, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, word_count, correction, correction_count) from the (word, count) of a corpus.

    Words of `least_length` letters or more take part. A correction is `times` as
    frequent as the word or more, and one edit away; the most frequent one is taken, of
    equal ones the first. Only words that share a shortened form are compared, and only
    words seen `times` times can be corrections, which leaves few on that side.
    """
    words = counts.where(F.col("word").rlike(r"^\p{L}+\z") & (F.char_length("word") >= least_length))
    rare = words.select("word", F.col("count").alias("word_count"), F.explode(_shortened("word")).alias("form"))
    known = words.where(F.col("count") >= times).select(
        F.col("word").alias("correction"), F.col("count").alias("correction_count"), F.explode(_shortened("word")).alias("form"))
    near = rare.join(known, "form").where(F.col("correction_count") >= times * F.col("word_count")).where(one_edit_apart("word", "correction"))
    best = near.groupBy("word", "word_count").agg(F.min(F.struct((-F.col("correction_count")).alias("order"), "correction")).alias("best"))
    return best.select("word", "word_count", "best.correction", (-F.col("best.order")).alias("correction_count"))
