"""Word-count queries over `text_lines` (file_id, path, line_no, value) and
merging of `partial_counts` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsmith.operators import counts as count_ops
from recordsmith.operators import sketches
from recordsmith.operators import text as ops
from recordsmith.operators.layout import hash_shards
from recordsmith.operators.spelling import misspellings
from recordsmith.functions.text import NORMALIZE_PUNCTUATION
from recordsmith.sources.tables import read_table

SHARDS = 6
TOP_WORDS = 100
# Report every word of at least 0.1% of occurrences, none below 0.09%, counts within 0.01%.
FREQUENT_SHARE = 0.001


def lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Case-sensitive word frequencies over every line of every file."""
    return ops.word_count(lines(spark, tables))


def word_count_with_letter_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies; the A/B/C counters come with it (see jobs.run_word_count_with_letter_counters)."""
    counts, _ = ops.word_count_with_letter_counters(lines(spark, tables))
    return counts


def initial_letter_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token occurrences starting with A, B or C in either case."""
    return ops.initial_letter_counts(ops.words(lines(spark, tables)))


def word_count_by_initial_shard(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies with the output shard chosen by the word's lower-cased first character."""
    return ops.shard_by_initial(ops.word_count(lines(spark, tables)), SHARDS)


def word_count_hash_sharded(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies hash-partitioned into six shards, each sorted by word."""
    return hash_shards(ops.word_count(lines(spark, tables)), "word", SHARDS)


def word_count_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies ignoring case and the 27 punctuation characters."""
    return ops.word_count_normalized(lines(spark, tables))


def text_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token occurrence with its line and position."""
    return ops.positioned_tokens(lines(spark, tables))


def normalized_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per normalized token occurrence with its line and position."""
    return ops.positioned_tokens(lines(spark, tables), normalized=True)


def word_count_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Case-sensitive word frequencies per file."""
    return ops.word_count_per_file(lines(spark, tables))


def merge_partial_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Totals per key of well-formed `key<TAB>count` partial-count lines."""
    return count_ops.merge_partial_counts(read_table(spark, tables, "partial_counts"))


def probable_misspellings(spark: SparkSession, tables: str) -> DataFrame:
    """Rare words that are one edit away from a word at least 100 times as frequent, with that word."""
    return misspellings(word_count_normalized(spark, tables))


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct case-sensitive words."""
    return sketches.approx_distinct(ops.words(lines(spark, tables)), "word", "distinct_words")


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most frequent words with rank and count."""
    return ops.top_words(ops.word_count(lines(spark, tables)), TOP_WORDS)


def frequent_words_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Words making up at least 0.1% of all token occurrences, with estimated counts."""
    return sketches.frequent_items(ops.words(lines(spark, tables)), "word", FREQUENT_SHARE)


def file_key_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The ten words that best characterise each text file against the rest of the corpus."""
    return ops.key_terms(lines(spark, tables))


def two_word_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbouring words that occur together more often than their single frequencies suggest."""
    return ops.phrases(lines(spark, tables))


def word_count_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Word-count table built by merging per-batch counts; see operators.upsert."""
    from recordsmith.plans.jobs import upsert_word_counts_in_batches
    from recordsmith.session import fresh_state_folder
    table = fresh_state_folder(spark, "word_count_upsert")
    return upsert_word_counts_in_batches(spark, lines(spark, tables), table)


# ---------------------------------------------------------------- SQL statements of the same results

# Whitespace tokens of every line (separators: space, tab, LF, CR, FF).
_TOKENS_SQL = r"""
  SELECT file_id, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines
"""

WORD_COUNT_SQL = rf"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM ({_TOKENS_SQL}) t
GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = rf"""
SELECT file_id, word, CAST(count(*) AS BIGINT) AS count
FROM ({_TOKENS_SQL}) t
GROUP BY file_id, word
"""

INITIAL_LETTER_COUNTS_SQL = rf"""
SELECT upper(substr(word, 1, 1)) AS letter, CAST(count(*) AS BIGINT) AS count
FROM ({_TOKENS_SQL}) t
WHERE substr(word, 1, 1) IN ('A', 'B', 'C', 'a', 'b', 'c')
GROUP BY 1
"""

WORD_COUNT_BY_INITIAL_SHARD_SQL = rf"""
SELECT word, CAST(count(*) AS BIGINT) AS count, CAST(unicode(lower(substr(word, 1, 1))) % 6 AS INTEGER) AS shard
FROM ({_TOKENS_SQL}) t
GROUP BY word
"""

TOP_WORDS_SQL = rf"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) c
ORDER BY count DESC, word
LIMIT 100
"""

TEXT_TOKENS_SQL = r"""
SELECT file_id, line_no, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS position, unnest(toks) AS word
FROM (SELECT file_id, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines) t
"""

# Normalization: the 27 punctuation characters become spaces, then lower-case.
# The first replace applies the Unicode Final_Sigma rule (a capital sigma
# ending a word lowers to the final form), which plain lower() leaves out.
_NORMALIZED_LINES_SQL = f"""
  SELECT file_id, line_no,
         lower(regexp_replace(translate(value, '{NORMALIZE_PUNCTUATION.replace("'", "''")}', '{" " * len(NORMALIZE_PUNCTUATION)}'),
                              '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')) AS norm
  FROM text_lines
"""
_NORMALIZED_TOKEN_PATTERN = r"[\x00-\x08\x0b\x0e-\x1f]*([^ \t\n\r\f]*[^\x00-\x20])[\x00-\x08\x0b\x0e-\x1f]*"

NORMALIZED_TOKENS_SQL = rf"""
SELECT file_id, line_no, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS position, unnest(toks) AS word
FROM (SELECT file_id, line_no, regexp_extract_all(norm, '{_NORMALIZED_TOKEN_PATTERN}', 1) AS toks
      FROM ({_NORMALIZED_LINES_SQL}) n) t
"""

WORD_COUNT_NORMALIZED_SQL = rf"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM ({NORMALIZED_TOKENS_SQL}) t
GROUP BY word
"""

# Partial counts: strip whitespace, split at the first tab, keep integer counts.
MERGE_PARTIAL_COUNTS_SQL = r"""
WITH stripped AS (
  SELECT regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line
  FROM partial_counts
), split AS (
  SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS key, substr(line, strpos(line, chr(9)) + 1) AS n
  FROM stripped WHERE strpos(line, chr(9)) > 0
)
SELECT key, CAST(sum(TRY_CAST(n AS BIGINT)) AS BIGINT) AS count
FROM split
WHERE regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS BIGINT) IS NOT NULL
GROUP BY key
"""

FILE_KEY_TERMS_SQL = f"""
WITH counts AS (
  SELECT file_id, word, count(*) AS occurrences FROM ({NORMALIZED_TOKENS_SQL}) t GROUP BY 1, 2
), scored AS (
  SELECT *, round(occurrences * ln((SELECT count(DISTINCT file_id) FROM counts) / files), 6) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts) f
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS rank, word, occurrences, files, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""

TWO_WORD_PHRASES_SQL = f"""
WITH lines AS (
  SELECT regexp_extract_all(norm, '{_NORMALIZED_TOKEN_PATTERN}', 1) AS toks FROM ({_NORMALIZED_LINES_SQL}) n
), pairs AS (
  SELECT first_word, second_word, count(*) AS pair_count
  FROM (SELECT unnest(toks[:-2]) AS first_word, unnest(toks[2:]) AS second_word FROM lines WHERE len(toks) > 1) p
  GROUP BY 1, 2
), totals AS (
  SELECT *, sum(pair_count) OVER () AS every, sum(pair_count) OVER (PARTITION BY first_word) AS as_first,
         sum(pair_count) OVER (PARTITION BY second_word) AS as_second
  FROM pairs
)
SELECT first_word, second_word, pair_count, pair_count * every / (as_first * as_second) AS lift
FROM totals WHERE pair_count >= 5 AND pair_count * every > as_first * as_second
"""
