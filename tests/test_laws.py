"""Relations that must hold between queries on the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from recordsmith.operators import counts as count_ops
from recordsmith.operators import text as text_ops
from recordsmith.plans import patents, stocks, text

from helpers import as_multiset, rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_count_sums(spark, tables):
    counts = text.word_count(spark, tables)
    tokens = text.text_tokens(spark, tables)
    assert counts.agg(F.sum("count")).collect()[0][0] == tokens.count()


def test_sharded_counts_equal_word_count(spark, tables):
    base = as_multiset(rows_of(text.word_count(spark, tables)))
    assert as_multiset([r[:2] for r in rows_of(text.word_count_by_initial_shard(spark, tables))]) == base
    assert as_multiset(rows_of(text.word_count_hash_sharded(spark, tables))) == base


def test_merging_partial_counts_of_two_halves_equals_word_count(spark, tables):
    lines = text.lines(spark, tables)
    halves = [lines.where(F.col("file_id") % 2 == r) for r in (0, 1)]
    partial = [text_ops.word_count(h).select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
               for h in halves]
    merged = count_ops.merge_partial_counts(partial[0].unionByName(partial[1]))
    # Words holding a tab or edge whitespace cannot round-trip through key<TAB>count lines.
    ws = count_ops.WHITESPACE_CLASS
    plain = text_ops.word_count(lines).where(~F.col("word").rlike(rf"\t|^{ws}|{ws}$"))
    got = dict(rows_of(merged))
    for word, count in rows_of(plain):
        assert got.get(word) == count


def test_rollup_totals_equal_the_sum_of_months(spark, tables):
    rollup = stocks.volume_rollup(spark, tables)
    months = rollup.where(~F.col("is_total")).groupBy("symbol").agg(F.sum("total_volume").alias("v"))
    totals = rollup.where(F.col("is_total")).select("symbol", F.col("total_volume").alias("v"))
    assert as_multiset(rows_of(months)) == as_multiset(rows_of(totals))
    assert rollup.where(F.col("symbol").isNull()).count() == 0


def test_rollup_totals_equal_volume_by_symbol_over_dated_rows(spark, tables):
    dated = stocks.prices(spark, tables).where(F.col("trade_date").isNotNull())
    from recordsmith.operators import stocks as stock_ops
    totals = stocks.volume_rollup(spark, tables).where("is_total").select("symbol", "total_volume")
    assert as_multiset(rows_of(totals)) == as_multiset(rows_of(stock_ops.volume_by_symbol(dated)))


def test_per_year_equals_per_year_country_summed(spark, tables):
    by_country = patents.patents_per_year_country(spark, tables).groupBy("gyear").agg(
        F.sum("patent_count").cast("bigint"))
    assert as_multiset(rows_of(by_country)) == as_multiset(rows_of(patents.patents_per_year(spark, tables)))


def test_normalized_count_ignores_case(spark, tables):
    import string
    lines = text.lines(spark, tables)
    shouted = lines.withColumn("value", F.translate("value", string.ascii_lowercase, string.ascii_uppercase))
    base = rows_of(text_ops.word_count_normalized(lines))
    assert as_multiset(rows_of(text_ops.word_count_normalized(shouted))) == as_multiset(base)
    assert all(w == w.lower() for w, _ in base)


def test_results_do_not_depend_on_partitioning(spark, tables):
    lines = text.lines(spark, tables)
    base = as_multiset(rows_of(text_ops.word_count(lines)))
    for n in (1, 5, 13):
        assert as_multiset(rows_of(text_ops.word_count(lines.repartition(n)))) == base


def test_sensor_type_parameter_case_does_not_matter(spark, tables):
    from recordsmith.operators import sensors as sensor_ops
    from recordsmith.sources.tables import read_table
    sensors = read_table(spark, tables, "sensor_readings")
    assert as_multiset(rows_of(sensor_ops.sensor_values(sensors, "TEMP"))) == as_multiset(
        rows_of(sensor_ops.sensor_values(sensors, "temp")))


@pytest.mark.parametrize("splits", [1, 13])
def test_ordered_report_and_joins_do_not_depend_on_input_splits(spark, tables, splits):
    from recordsmith.operators import joins, lookups, validate
    from recordsmith.operators import stocks as stock_ops
    from recordsmith.sources.tables import read_table

    raw = read_table(spark, tables, "daily_prices")
    report = lambda df: rows_of(stock_ops.volume_subtotal_report(stock_ops.volume_rollup(validate.typed_prices(df))))
    assert report(raw.repartition(splits)) == report(raw)

    customers, orders = read_table(spark, tables, "cust_records"), read_table(spark, tables, "order_records")
    totals = lambda c, o: as_multiset(rows_of(joins.customer_order_totals(c, o)))
    assert totals(customers.repartition(splits), orders.repartition(splits)) == totals(customers, orders)

    employees = read_table(spark, tables, "employees")
    departments = lookups.department_lookup(read_table(spark, tables, "departments").repartition(splits))
    named = lambda e: as_multiset(rows_of(joins.employee_departments(e, departments, on_missing="drop")))
    assert named(employees.repartition(splits)) == named(employees)
