"""Employees, customers and sensors on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from recordsmith.operators import joins, lookups
from recordsmith.operators import sensors as sensor_ops

from helpers import rows_of


@pytest.fixture()
def departments(spark):
    rows = [("10", "Sales", 1), ("20", "Ops", 2), ("20", "Research", 3), ("30", "Empty", 4)]
    return lookups.department_lookup(spark.createDataFrame(rows, "dept_id string, dept_name string, line_no long"))


def employees(spark, rows):
    return spark.createDataFrame(rows, "emp_id string, emp_name string, dept_id string")


def test_employee_departments_fail_on_padded_id(spark, departments):
    emps = employees(spark, [("1", "Ana", "10"), ("2", "Bo", "20"), ("3", "Cy", "010")])
    with pytest.raises(Exception, match="010"):
        joins.employee_departments(emps, departments).collect()


def test_employee_departments_fail_on_null_id(spark, departments):
    emps = employees(spark, [("1", "Ana", "10"), ("4", "Di", None)])
    with pytest.raises(Exception, match="NULL"):
        joins.employee_departments(emps, departments).collect()


def test_employee_departments_drop_missing(spark, departments):
    emps = employees(spark, [("1", "Ana", "10"), ("2", "Bo", "20"), ("3", "Cy", "010"), ("5", "Ed", " 10"),
                             ("2", "Bo", "20")])
    got = rows_of(joins.employee_departments(emps, departments, on_missing="drop"))
    assert sorted(got) == [("Research", "2", "Bo", "20"), ("Research", "2", "Bo", "20"), ("Sales", "1", "Ana", "10")]


def test_department_headcount_zero_for_empty(spark, departments):
    emps = employees(spark, [("1", "Ana", "10"), ("2", "Bo", "20"), ("2", "Bo", "20"), ("3", "Cy", "010")])
    assert sorted(rows_of(joins.department_headcount(emps, departments))) == [
        ("10", "Sales", 1), ("20", "Research", 2), ("30", "Empty", 0)]


def test_customer_order_totals(spark):
    customers = spark.createDataFrame([("1", "Ana"), ("2", "Bo"), ("3", "Ana"), (None, "Nil"), ("1", None)],
                                      "cust_id string, name string")
    orders = spark.createDataFrame(
        [("1", "o1", "100.10"), ("1", "o2", "0.20"), ("3", "o3", "5.00"), ("9", "o4", "7.50"),
         ("", "o5", "1.5"), ("3", "o6", "-2.0000"), ("3", "o7", "12,50"), ("3", "o8", "abc"), ("3", "o9", None),
         ("2", "o10", "12345678901234.5")],
        "cust_id string, order_ref string, amount string")
    got = sorted(rows_of(joins.customer_order_totals(customers, orders)))
    assert got == [("", "Nil", 1, 1.5), ("1", "Ana", 2, 100.3), ("2", "Bo", 1, 12345678901234.5),
                   ("3", "Ana", 2, 3.0), ("9", "", 1, 7.5)]


def test_tagged_union_keeps_everything(spark):
    customers = spark.createDataFrame([("1", "Ana"), ("1", "Ana"), (None, None)], "cust_id string, name string")
    orders = spark.createDataFrame([("1", "o1", "abc")], "cust_id string, order_ref string, amount string")
    got = rows_of(joins.tagged_union({"customer": (customers, "cust_id", "name"),
                                      "order": (orders, "cust_id", "amount")}))
    assert sorted(got, key=str) == sorted([("1", "customer", "Ana"), ("1", "customer", "Ana"),
                                           (None, "customer", None), ("1", "order", "abc")], key=str)


def sensors(spark):
    rows = [(("a", "9", "on"), ("1", "2")), (("A", "5", "off"), ("3", "4")), (("b", "1", "on"), ("5", "6")),
            (("a", "10", "on"), ("1", "2")), ((" a", "7", None), (None, None))]
    return spark.createDataFrame(rows, "key struct<sensor_type:string, ts:string, status:string>, "
                                       "value struct<value1:string, value2:string>")


def test_sensor_values_ignore_case_not_spaces(spark):
    got = rows_of(sensor_ops.sensor_values(sensors(spark), "A"))
    assert sorted(got) == [("1", "2"), ("1", "2"), ("3", "4")]


def test_sorted_records_compare_as_text(spark):
    got = [r[:2] for r in rows_of(sensor_ops.sorted_records(sensors(spark)))]
    assert got == [(" a", "7"), ("A", "5"), ("a", "10"), ("a", "9"), ("b", "1")]


def test_key_counts_keep_null_status(spark):
    got = sorted(rows_of(sensor_ops.key_counts(sensors(spark))), key=str)
    assert (" a", None, 1) in got and ("a", "on", 2) in got


def test_sorted_records_spread_a_hot_repeated_record(spark):
    hot = [(("a", "1", "on"), ("1", "2"))] * 3000
    rest = [((t, str(i), "on"), (str(i), "0")) for i, t in enumerate(["b", "c", "A"] * 300)]
    df = spark.createDataFrame(hot + rest, "key struct<sensor_type:string, ts:string, status:string>, "
                                           "value struct<value1:string, value2:string>").repartition(4)
    # Small test data would otherwise be coalesced into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = sensor_ops.sorted_records(df)
        rows = [tuple(r) for r in ordered.collect()]
        per_task = ordered.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows == sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    assert max(r["count"] for r in per_task) < 3000
