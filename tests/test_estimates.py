"""Estimating queries against exact answers computed the plain way on the same tables."""

import bisect
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordsmith.operators import text as text_ops
from recordsmith.plans import patents, stocks, text

from helpers import rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_words_within_five_percent(spark, tables):
    est = text.approx_distinct_words(spark, tables).collect()[0]["distinct_words"]
    exact = text_ops.word_count(text.lines(spark, tables)).count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_assignees_per_year_within_five_percent(spark, tables):
    typed = patents.patents(spark, tables)
    exact = dict(rows_of(typed.where("gyear IS NOT NULL AND assignee IS NOT NULL")
                         .groupBy("gyear").agg(F.countDistinct("assignee"))))
    est = dict(rows_of(patents.approx_distinct_assignees(spark, tables)))
    assert est.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n


def test_volume_quantile_ranks(spark, tables):
    volumes = {}
    for symbol, volume in rows_of(stocks.prices(spark, tables).where("volume IS NOT NULL").select("symbol", "volume")):
        volumes.setdefault(symbol, []).append(volume)
    got = {s: (p50, p90) for s, p50, p90 in rows_of(stocks.approx_volume_quantiles(spark, tables))}
    assert got.keys() == volumes.keys()
    for symbol, values in volumes.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9), got[symbol]):
            lo, hi = bisect.bisect_left(values, est) + 1, bisect.bisect_right(values, est)
            assert lo <= hi, "estimate must be one of the volumes"
            # some rank the estimate may take lies within 0.01 n of q n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_words_bounds(spark, tables):
    lines = text.lines(spark, tables)
    counts = Counter(dict(rows_of(text_ops.word_count(lines))))
    n = sum(counts.values())
    got = dict(rows_of(text.frequent_words_approx(spark, tables)))
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0009 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.0001 * n
