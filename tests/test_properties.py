"""Randomized checks of the tokenizers and the partial-count parser against plain Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordsmith.operators import counts as count_ops
from recordsmith.operators import text as ops

from helpers import rows_of
from test_text import PUNCT, python_normalized, python_tokens

# Characters that matter to the tokenizers: separators, other control and space
# characters, the punctuation set, letters with case rules, and text beyond the BMP.
ALPHABET = list(" \t\n\r\f\x0b\x00\x01\x1f\xa0 ") + list(PUNCT) + list("aAbBcCßΣσİı#$~") + ["\U0001F600", "漢"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)
QUICK = settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def lines_df(spark, values):
    return spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(values)],
                                 "file_id long, line_no long, value string")


@QUICK
@given(values=LINES)
def test_word_count_matches_python(spark, values):
    want = Counter(t for v in values for t in python_tokens(v))
    assert dict(rows_of(ops.word_count(lines_df(spark, values)))) == dict(want)


@QUICK
@given(values=LINES)
def test_normalized_tokens_match_python(spark, values):
    got = rows_of(ops.positioned_tokens(lines_df(spark, values), normalized=True))
    want = [(1, i + 1, p + 1, t) for i, v in enumerate(values) for p, t in enumerate(python_normalized(v))]
    assert sorted(got) == sorted(want)


def python_merge(values):
    totals = {}
    for v in values:
        line = v.strip()
        if "\t" not in line:
            continue
        key, n = line.split("\t", 1)
        body = n[1:] if n[:1] in "+-" else n
        if not body or not body.isascii() or not body.isdigit():
            continue
        value = int(n)
        if not -(2 ** 63) <= value < 2 ** 63:
            continue
        totals[key] = totals.get(key, 0) + value
    return totals


COUNT_LINES = st.lists(
    st.builds(lambda k, sep, n, pad: pad + k + sep + n + pad,
              st.text(alphabet="ab .", max_size=4),
              st.sampled_from(["\t", "", "\t\t", " "]),
              st.one_of(st.integers(-10 ** 12, 10 ** 12).map(str), st.sampled_from(["x", "3.0", "+4", "", "1\t2",
                                                                                    "99999999999999999999"])),
              st.sampled_from(["", " ", "\t", "\xa0"])),
    min_size=1, max_size=60)


@QUICK
@given(values=COUNT_LINES)
def test_merge_partial_counts_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert dict(rows_of(count_ops.merge_partial_counts(df))) == python_merge(values)


def python_date(text):
    import datetime
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return datetime.date(y, m, d).isoformat()
    except ValueError:
        return None


DATES = st.lists(
    st.one_of(
        st.builds(lambda y, m, d, pm, pd: f"{y}-{m:0{pm}d}-{d:0{pd}d}",
                  st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from([1, 2]),
                  st.sampled_from([1, 2])),
        st.sampled_from(["#N/A", "", "2010", "2010-02", "2010-02-08 ", " 2010-02-08", "2010/02/08", "20100208"])),
    min_size=1, max_size=80)


@QUICK
@given(values=DATES)
def test_dates_parse_like_a_strict_calendar(spark, values):
    from recordsmith.functions.parse import parse_date
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0].isoformat() if r[0] else None for r in df.select(parse_date("d")).collect()]
    assert got == [python_date(v) for v in values]
