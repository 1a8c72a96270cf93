"""Column profiles by hand; one value fills a third of the rows."""

from pyspark.sql import functions as F

from recordsmith.operators import profile as operator
from recordsmith.operators.profile import profile, value_counts

SCHEMA = "id long, s struct<a: string, b: string>"


def test_profile_by_hand(spark):
    rows = [(1, ("x", None))] * 3 + [(2, ("", "é")), (3, (" \t\r\n\f", "z")), (None, ("X", "\x0b")), (2, (None, "z")), (2, None), (1000000, (" ", "é"))]
    found = profile(value_counts(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert {tuple(r) for r in found} == {
        ("id", 9, 1, 0, 4, "1", 3), ("s.a", 9, 2, 2, 5, "x", 3), ("s.b", 9, 4, 0, 3, "z", 2)}


def test_no_rows(spark):
    found = profile(value_counts(spark.createDataFrame([], SCHEMA))).collect()
    assert {tuple(r) for r in found} == {(name, 0, 0, 0, 0, None, 0) for name in ("id", "s.a", "s.b")}


def test_values_are_held_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(operator, "CELLS", 10, raising=False)
    counts = value_counts(spark.range(100))
    before_shuffle = counts._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle  # it would hold every different value of a file
    assert counts.rdd.getNumPartitions() == 11
    assert {tuple(r) for r in counts.collect()} == {("id", str(i), 1) for i in range(100)} | {("id", None, 0)}


def test_counts_of_several_portions_add_up(spark):
    texts = spark.range(0, 60000, 1, 1).select(F.repeat((F.col("id") % 2).cast("string"), F.lit(1000)).alias("text"))
    assert {tuple(r) for r in value_counts(texts).collect()} == {("text", "0" * 1000, 30000), ("text", "1" * 1000, 30000), ("text", None, 0)}
