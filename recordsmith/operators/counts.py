"""Merging `key<TAB>count` lines written by earlier counting tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.parse import parse_long

# Characters a line is stripped of at both ends: Unicode whitespace (tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators, space, next line, no-break space, ogham space mark, the spaces
# U+2000..U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def strip_whitespace(c):
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def parse_partial_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """(key, count) from `key<TAB>count` lines; a line without a tab or an integer count is dropped alone.

    The line is stripped, then split at its first tab only, so a second tab
    stays in the count text and makes it malformed.
    """
    parts = F.split(strip_whitespace(F.col(column)), "\t", 2)
    return (lines.select(parts.alias("_p"))
            .where(F.size("_p") == 2)
            .select(F.col("_p")[0].alias("key"), parse_long(F.col("_p")[1]).alias("count"))
            .where(F.col("count").isNotNull()))


def merge_partial_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """(key, count): the sum of every well-formed partial count of each key."""
    return (parse_partial_counts(lines, column).groupBy("key")
            .agg(F.sum("count").cast("bigint").alias("count")))
