"""Rows in order of time against plain loops; one key holds a third of all rows."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recordsmith.operators import sensors, timeline
from recordsmith.operators.changes import changed_keys
from recordsmith.operators.quantiles import exact_quantiles


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    keys = ["busy"] * 150 + [f"k{i % 12}" for i in range(300)]
    return [(key, draw.choice([draw.randrange(90), draw.randrange(-2000, 2000)]), draw.choice("abc")) for key in keys]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "key string, at long, kind string").repartition(6)


@pytest.mark.parametrize("slot", [7, 86_400])
def test_previous_row(table, rows, slot):
    def previous(key, at):
        earlier = [(t, kind) for k, t, kind in rows if k == key and t < at]
        return max(earlier, default=None)

    found = timeline.with_previous(table, "key", "at", F.struct("kind"), slot).collect()
    assert {(r.key, r.at): r.previous and (r.previous.at, r.previous.record.kind) for r in found} == {
        (key, at): previous(key, at) for key, at, _ in rows}


def test_causes_before(table, rows):
    causes = [(k, t) for k, t, kind in rows if kind == "a"]
    want = Counter()
    for key, at, kind in rows:
        near = [t for k, t in causes if k == key and at - 10 <= t < at]
        if kind == "b" and near:
            want[(key, at, len(near), max(near))] += 1
    found = timeline.preceded(table.where("kind = 'b'").select("key", "at"), table.where("kind = 'a'"), "key", "at", within=10)
    assert Counter(tuple(r) for r in found.collect()) == want


def test_sessions_of_batches_merge_to_those_of_all_rows(table, rows):
    want = Counter()
    for key in {k for k, *_ in rows}:
        run = []
        for at in [*sorted(t for k, t, _ in rows if k == key), float("inf")]:
            if run and at > run[-1] + 10:
                want[(key, run[0], run[-1], len(run))] += 1
                run = []
            run.append(at)
    counts = {"n": F.lit(1)}
    whole = timeline.sessions(table, "key", "at", counts, gap=10)
    parts = [timeline.sessions(table.where(F.col("kind") == kind), "key", "at", counts, gap=10) for kind in "abc"]
    merged = timeline.merged_sessions(parts[2].union(parts[0]).union(parts[1]), "key", ["n"], gap=10)
    for found in (whole, merged):
        assert Counter(tuple(r) for r in found.collect()) == want


def test_hours_and_faults_by_hand(spark):
    rows = [(("Temp", "3600", "ON"), ("1.5", "x")), (("temp", "7199", "Fault"), ("-2", None)), (("TEMP", "7200", "fault"), ("1e3", "4")),
            ((" temp", "7201", None), (None, None)), (("temp", "-5", "on"), ("1", "1")), ((None, "7", "on"), ("1", "1")),
            (("temp", "7200", "fault"), ("1e3", "5"))]
    found = sensors.readings(spark.createDataFrame(rows, "key struct<sensor_type string, ts string, status string>, value struct<value1 string, value2 string>"))
    assert sorted(map(tuple, sensors.hourly(found).collect())) == [
        (" temp", 7200, 1, 0, None, None, None, None), ("temp", 3600, 2, 1, -0.25, -2.0, 1.5, None), ("temp", 7200, 2, 2, None, None, None, 4.5)]
    assert sorted(map(tuple, sensors.fault_context(found).collect())) == [
        ("temp", 7199, "-2", None, 3600, "ON", "1.5", "x"), ("temp", 7200, "1e3", "4", 7199, "Fault", "-2", None),
        ("temp", 7200, "1e3", "5", 7199, "Fault", "-2", None)]


def test_quantiles_are_values_that_occur(spark, monkeypatch):
    monkeypatch.setattr("recordsmith.operators.quantiles.SORTED", 20)
    draw = random.Random(2)
    values = sorted([Decimal(draw.randrange(-10**7, 10**7)) / 1000 for _ in range(200)] + [Decimal("7.5")] * 100 + [Decimal(10) ** 20, -Decimal(10) ** 20])
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "v decimal(28,6)").repartition(4)
    percents = [0, 1, 50, 99, 100]
    count, found = exact_quantiles(table, "v", percents)
    assert count == len(values) and found == [values[max(-(-len(values) * p // 100), 1) - 1] for p in percents]
    assert exact_quantiles(table.where("v is null"), "v", [50]) == (0, [None])


def test_changes_between_versions(spark):
    old = [("same", "x", None), ("same", "x", None), ("gone", "a", "b"), ("less", "", "1"), ("less", "", "1"), ("null", None, ""), (None, "p", "q")]
    new = [("same", "x", None), ("same", "x", None), ("new", "a", "b"), ("less", "", "1"), ("null", "", None), (None, "p", "r")]
    old, new = (spark.createDataFrame(rows + [("hot", "h", "h")] * 10, "id string, a string, b string") for rows in (old, new))
    for buckets in (1, 1 << 20):
        found = changed_keys(old, new, "id", buckets)
        assert {tuple(r) for r in found.collect()} == {
            ("gone", "removed", 1, 0), ("new", "added", 0, 1), ("less", "changed", 2, 1), ("null", "changed", 1, 1), (None, "changed", 1, 1)}
