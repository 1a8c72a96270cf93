"""Hand-worked results of the queries that compare stocks, patents, files and customers."""

import os

import pytest

from recordsmith.operators import joins, patents, stocks, text


def test_risk_profile(spark):
    # `A` falls by half and then doubles; the market is the mean of both symbols.
    rows = [("A", "2010-01-01", 4.0), ("A", "2010-01-02", 2.0), ("A", "2010-01-02", 1.0), ("A", "2010-01-03", 4.0),
            ("B", "2010-01-01", 1.0), ("B", "2010-01-02", 1.0), ("B", "2010-01-03", 1.0), ("B", "2010-01-04", float("nan")),
            ("C", "2010-01-01", 5.0), ("C", "2010-01-02", 5.0), ("D", None, 5.0), ("D", "2010-01-03", float("inf"))]
    prices = spark.createDataFrame(rows, "symbol string, trade_date string, price_adj_close double").withColumn(
        "trade_date", stocks.F.col("trade_date").cast("date"))
    a, b = sorted(stocks.risk_profile(prices).collect())
    assert (a.symbol, a.return_days, a.total_return, a.max_drawdown) == ("A", 2, 0.0, 0.5)
    assert a.volatility == pytest.approx(1.5 / 2 ** 0.5)
    assert a.beta == pytest.approx(1.5 / (0.5 + 0.5 / 3))
    assert tuple(b) == ("B", 2, 0.0, 0.0, 0.0, 0.0)


def test_citation_impact_counts_patents_without_assignee_in_the_mean(spark):
    rows = [(1990, 1, 7, 6), (1990, 1, None, 0), (1990, 1, 8, 3), (1991, 1, 7, 0), (1990, None, 7, 9)]
    found = patents.citation_impact(spark.createDataFrame(rows, "gyear int, cat int, assignee long, creceive int"))
    assert sorted(tuple(r) for r in found.collect()) == [(7, 1, 2.0), (8, 1, 1.0)]


def test_key_terms_and_phrases(spark):
    lines = spark.createDataFrame([(1, "New York, new york and"), (1, "new York new-york"), (2, "and so"), (3, " ")],
                                  "file_id long, value string")
    found = [tuple(r)[:5] for r in text.key_terms(lines).orderBy("file_id", "rank").collect()]
    assert found == [(1, 1, "new", 4, 1), (1, 2, "york", 4, 1), (2, 1, "so", 1, 1)]
    # Eight pairs: `new york` four times, `york new` twice, `york and` and `and so` once.
    found = sorted(tuple(r) for r in text.phrases(lines, least=2).collect())
    assert found == [("new", "york", 4, 4 * 8 / (4 * 4)), ("york", "new", 2, 2 * 8 / (3 * 2))]


def test_revenue_classes_in_many_partitions(spark, scratch):
    totals = spark.createDataFrame([(f"{i:03}", "x", "1") for i in range(100)] + [("neg", "y", "-5"), ("big", "z", "100")],
                                   "cust_id string, name string, total string")
    totals = totals.withColumn("total", joins.F.col("total").cast("decimal(28,6)"))
    found = joins.revenue_classes(totals, os.path.join(scratch, "classes")).collect()
    classes = {r.cust_id: (r.abc_class, int(r.running_revenue)) for r in found}
    assert classes["big"] == ("A", 100) and classes["neg"] == ("C", 200)
    assert classes["059"] == ("A", 160) and classes["060"] == ("B", 161)
    assert classes["089"] == ("B", 190) and classes["090"] == ("C", 191)


def test_customers_without_revenue_are_in_the_last_class(spark, scratch):
    totals = spark.createDataFrame([("a", "x", 0)], "cust_id string, name string, total int").withColumn(
        "total", joins.F.col("total").cast("decimal(28,6)"))
    assert [r.abc_class for r in joins.revenue_classes(totals, os.path.join(scratch, "none")).collect()] == ["C"]
