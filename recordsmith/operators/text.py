"""Word counting over lines of text.

Tokens are split in the JVM, exploded, and counted with groupBy: Spark plans
a partial (map-side) count before the shuffle, so even a word that makes up a
third of a corpus crosses the network once per map task, not once per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.functions.text import first_character, normalized_token_array, token_array, unicode_lower

INITIAL_LETTERS = ("A", "B", "C")


def words(lines: DataFrame, column: str = "value", keep: tuple = ()) -> DataFrame:
    """One `word` row per whitespace token of every line (case and punctuation kept)."""
    return lines.select(*keep, F.explode(token_array(column)).alias("word"))


def positioned_tokens(lines: DataFrame, column: str = "value", keep: tuple = ("file_id", "line_no"),
                      normalized: bool = False) -> DataFrame:
    """One row per token with its 1-based `position` among the line's tokens."""
    tokens = normalized_token_array(column) if normalized else token_array(column)
    return (lines.select(*keep, F.posexplode(tokens).alias("pos", "word"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word"))


def normalized_words(lines: DataFrame, column: str = "value", keep: tuple = ()) -> DataFrame:
    """One `word` row per normalized token: punctuation replaced, lower-cased, stripped."""
    return lines.select(*keep, F.explode(normalized_token_array(column)).alias("word"))


def count_words(tokens: DataFrame, by: tuple = ()) -> DataFrame:
    """Occurrences of each word (per `by` group), as a 64-bit `count`."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Case-sensitive token frequencies: (word, count)."""
    return count_words(words(lines, column))


def word_count_normalized(lines: DataFrame, column: str = "value") -> DataFrame:
    """Token frequencies ignoring case and the 27 punctuation characters."""
    return count_words(normalized_words(lines, column))


def word_count_per_file(lines: DataFrame, column: str = "value", file_col: str = "file_id") -> DataFrame:
    """Case-sensitive token frequencies per file: (file_id, word, count)."""
    return count_words(words(lines, column, keep=(file_col,)), by=(file_col,))


def initial_letter_counts(tokens: DataFrame, letters: tuple = INITIAL_LETTERS,
                          weight: str | None = None) -> DataFrame:
    """Token occurrences starting with each letter, either case: (letter, count).

    `tokens` holds a `word` column; with `weight`, each row stands for that
    many occurrences (so the counters can be read off an aggregated word count).
    Only the plain ASCII letters count; a letter with no occurrence has no row.
    """
    accepted = [c for letter in letters for c in (letter.upper(), letter.lower())]
    initial = first_character("word")
    amount = F.col(weight) if weight else F.lit(1)
    return (tokens.where(initial.isin(accepted))
            .groupBy(F.upper(initial).alias("letter"))
            .agg(F.sum(amount).cast("bigint").alias("count")))


def word_count_with_letter_counters(lines: DataFrame, column: str = "value",
                                    letters: tuple = INITIAL_LETTERS) -> tuple[DataFrame, DataFrame]:
    """Word counts plus the initial-letter counters, from one pass over the lines.

    The counters are derived from the aggregated word counts (a word's count
    is the number of its occurrences), so they need no second scan of the
    text, and unlike accumulators they stay exact when tasks or stages are
    retried after an executor loss.
    """
    counts = word_count(lines, column)
    return counts, initial_letter_counts(counts, letters, weight="count")


def shard_by_initial(counts: DataFrame, shards: int = 6) -> DataFrame:
    """Add `shard`: code point of the lower-cased word's first character modulo `shards`."""
    return counts.withColumn("shard", F.pmod(F.ascii(unicode_lower("word")), F.lit(shards)).cast("int"))


def ranked(df: DataFrame, order: list, limit: int, rank_col: str = "rank") -> DataFrame:
    """The first `limit` rows in `order`, numbered 1..limit.

    `orderBy(...).limit(n)` is planned as a per-partition top-n followed by a
    merge of at most n rows per partition, never a full sort; the window that
    numbers the rows then sees only those n rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent words, ties broken by word: (rank, word, count)."""
    return ranked(counts, [F.col("count").desc(), F.col("word").asc()], n).select("rank", "word", "count")


def key_terms(lines: DataFrame, terms: int = 10) -> DataFrame:
    """(file_id, rank, word, occurrences, files, score): the words that best tell each file from the others.

    The score is a word's occurrences in the file times ln(files with any word /
    files with this word), to six decimals; ties go by word. A word found in every
    file scores 0 and is left out.
    """
    counts = count_words(normalized_words(lines, keep=("file_id",)), by=("file_id",)).withColumnRenamed("count", "occurrences")
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    every = counts.agg(F.count_distinct("file_id")).scalar()
    score = F.round(F.col("occurrences") * F.ln(every / F.col("files")), 6)
    best = Window.partitionBy("file_id").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).where("score > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= terms)
            .select("file_id", "rank", "word", "occurrences", "files", "score"))


def phrases(lines: DataFrame, least: int = 5) -> DataFrame:
    """(first_word, second_word, pair_count, lift): neighbouring words that meet more often than by chance.

    Pairs stay within a line. The lift compares a pair's count with what the two
    words' own counts in pairs would give; pairs seen under `least` times or with a
    lift of 1 or less are left out. Pairs are counted first, all else is summed from the counts.
    """
    words = lines.select(normalized_token_array("value").alias("words"))
    pair = F.zip_with("words", F.slice("words", 2, F.size("words")),
                      lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    pairs = (words.select(F.inline(pair)).where("second_word is not null")
             .groupBy("first_word", "second_word").agg(F.count("*").alias("pair_count")))
    firsts = pairs.groupBy("first_word").agg(F.sum("pair_count").alias("as_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("pair_count").alias("as_second"))
    every = pairs.agg(F.sum("pair_count")).scalar()
    found = (pairs.where(F.col("pair_count") >= least).join(firsts, "first_word").join(seconds, "second_word")
             .withColumn("met", F.col("pair_count").cast("decimal(19,0)") * every.cast("decimal(19,0)"))
             .withColumn("chance", F.col("as_first").cast("decimal(19,0)") * F.col("as_second").cast("decimal(19,0)")))
    return found.where("met > chance").select(
        "first_word", "second_word", "pair_count", (F.col("met").cast("double") / F.col("chance").cast("double")).alias("lift"))
