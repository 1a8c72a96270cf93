"""Word counting on small hand-built lines, including odd ones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordsmith.operators import counts as count_ops
from recordsmith.operators import sketches
from recordsmith.operators import text as ops

from helpers import rows_of

WORDS_TXT = ["Apple apple, Bear", "bear\t cat—Cat", "", "don't C# bear"]


def lines_df(spark, values):
    return spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(values)], "file_id long, line_no long, value string")


def test_word_count_keeps_case_and_punctuation(spark):
    got = dict(rows_of(ops.word_count(lines_df(spark, WORDS_TXT))))
    assert got == {"bear": 2, "Apple": 1, "apple,": 1, "Bear": 1, "cat—Cat": 1, "don't": 1, "C#": 1}


def test_word_count_normalized(spark):
    got = dict(rows_of(ops.word_count_normalized(lines_df(spark, WORDS_TXT))))
    assert got == {"bear": 3, "apple": 2, "cat": 2, "don": 1, "t": 1, "c#": 1}


def test_initial_letter_counts(spark):
    got = dict(rows_of(ops.initial_letter_counts(ops.words(lines_df(spark, WORDS_TXT)))))
    assert got == {"A": 2, "B": 3, "C": 2}


def test_initial_letter_counts_skip_accented_and_absent_letters(spark):
    got = dict(rows_of(ops.initial_letter_counts(ops.words(lines_df(spark, ["ápple Apple bob", "xyz"])))))
    assert got == {"A": 1, "B": 1}


def test_letter_counters_equal_initial_letter_counts(spark):
    lines = lines_df(spark, WORDS_TXT + ["Crab crab cab ábc"])
    counts, counters = ops.word_count_with_letter_counters(lines)
    assert dict(rows_of(counters)) == dict(rows_of(ops.initial_letter_counts(ops.words(lines))))
    assert dict(rows_of(counts)) == dict(rows_of(ops.word_count(lines)))


def test_shard_by_initial(spark):
    got = {w: s for w, _, s in rows_of(ops.shard_by_initial(ops.word_count(lines_df(spark, WORDS_TXT))))}
    assert got == {"Apple": 1, "apple,": 1, "Bear": 2, "bear": 2, "C#": 3, "cat—Cat": 3, "don't": 4}


def test_shard_uses_full_code_point_above_bmp(spark):
    # U+1F600 is 128512; 128512 % 6 == 4
    got = rows_of(ops.shard_by_initial(ops.word_count(lines_df(spark, ["\U0001F600x"]))))
    assert got == [("\U0001F600x", 1, 4)]


ODD_LINES = [
    "",                                   # empty line
    "   \t  ",                            # whitespace only
    "  lead and  inner\t\ttabs ",         # leading spaces, runs of separators
    "nbsp joins vt\u000bjoins",      # no-break space and vertical tab belong to tokens
    "cr\rlf\nff\fsplit",                  # carriage return, line feed and form feed separate
    "Ελληνικά ΛΟΓΟΣ 漢字 \U0001F600!",     # Greek (final sigma), CJK, emoji
    "\u0001ctrl\u0002 \u0003",            # control characters at token edges
]


def python_tokens(value):
    out, cur = [], []
    for ch in value:
        if ch in " \t\n\r\f":
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def test_tokens_match_a_plain_python_tokenizer(spark):
    got = rows_of(ops.positioned_tokens(lines_df(spark, ODD_LINES)))
    want = [(1, i + 1, p + 1, tok) for i, v in enumerate(ODD_LINES) for p, tok in enumerate(python_tokens(v))]
    assert sorted(got) == sorted(want)


PUNCT = "‘’-—–_='`+,;:\"!?@&()[]{}\\/."


def python_normalized(value):
    for ch in PUNCT:
        value = value.replace(ch, " ")
    out = []
    for tok in python_tokens(value):
        tok = tok.lower().strip("".join(chr(c) for c in range(0x21)))
        if tok:
            out.append(tok)
    return out


def test_normalized_tokens_match_a_plain_python_normalizer(spark):
    extra = ["“Quoted” don't-stop ΑΕΣ. e-mail@x.org #tag $5 a|b ~x <y> 1…2", "\u0001\u0002 \u0003Ab\u0004"]
    values = ODD_LINES + extra
    got = rows_of(ops.positioned_tokens(lines_df(spark, values), normalized=True))
    want = [(1, i + 1, p + 1, tok) for i, v in enumerate(values) for p, tok in enumerate(python_normalized(v))]
    assert sorted(got) == sorted(want)


def test_word_count_laws(spark):
    lines = lines_df(spark, ODD_LINES * 3)
    counts = dict(rows_of(ops.word_count(lines)))
    want = Counter(t for v in ODD_LINES * 3 for t in python_tokens(v))
    assert counts == dict(want)
    # Independent of how lines are split into partitions.
    assert dict(rows_of(ops.word_count(lines.repartition(7)))) == counts


def test_word_count_per_file_sums_to_word_count(spark):
    rows = [(f, i, v) for f in (1, 2, 3) for i, v in enumerate(ODD_LINES)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, value string")
    per_file = ops.word_count_per_file(lines).groupBy("word").agg(F.sum("count").alias("count"))
    assert dict(rows_of(per_file)) == dict(rows_of(ops.word_count(lines)))


def test_top_words_breaks_ties_by_word(spark):
    lines = lines_df(spark, ["b a c", "a b", "z"])
    got = rows_of(ops.top_words(ops.word_count(lines), 3))
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_frequent_items_are_exact(spark):
    tokens = ["the"] * 500 + ["a"] * 5 + [f"w{i}" for i in range(4495)]
    df = spark.createDataFrame([(t,) for t in tokens], "word string").repartition(3)
    # N = 5000: the threshold is 5 occurrences; exact counts.
    assert dict(rows_of(sketches.frequent_items(df, "word", 0.001))) == {"the": 500, "a": 5}


def test_merge_partial_counts_drops_only_malformed_lines(spark):
    values = ["1963.US\t2", "1963.BE\t1", "1963.US\t3", "no-tab", "1964.US\tx", "  1964.US\t4 \t",
              "k\t3.0", "k\ta\t3", "", "\t7", "big\t3000000000", "big\t3000000000", "neg\t-2", "plus\t+5",
              "Key\t1", "k k\t1", "over\t99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = dict(rows_of(count_ops.merge_partial_counts(df)))
    # "\t7" loses its tab to the strip, so it has no tab left and is dropped.
    assert got == {"1963.US": 5, "1963.BE": 1, "1964.US": 4, "big": 6000000000, "neg": -2,
                   "plus": 5, "Key": 1, "k k": 1}


def test_merge_partial_counts_empty_input(spark):
    df = spark.createDataFrame([], "value string")
    assert count_ops.merge_partial_counts(df).count() == 0


@pytest.mark.parametrize("distinct", [1, 37, 20000, 300000])
def test_approx_distinct_within_five_percent(spark, distinct):
    df = spark.range(0, 2 * distinct).select(
        F.concat(F.lit("w"), (F.col("id") % distinct).cast("string")).alias("word"))
    est = sketches.approx_distinct(df, "word", "n").collect()[0]["n"]
    assert abs(est - distinct) <= 0.05 * distinct


def test_lower_casing_does_not_follow_the_jvm_locale(spark):
    # Under a Turkish default locale plain lower() would give a dotless i here.
    got = dict(rows_of(ops.word_count_normalized(lines_df(spark, ["IİΣ ΑΣ Istanbul"]))))
    assert got == {"ii̇ς": 1, "ας": 1, "istanbul": 1}
