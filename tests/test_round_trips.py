"""Landing tables written out as delimited or plain-text files and read back by the raw-file readers."""

import os

import pytest
from pyspark.sql import functions as F

from recordsmith.sources import tables

from helpers import as_multiset, rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def write_csv(df, path, sep=","):
    # RFC 4180 quoting: quotes doubled inside quoted fields; NULL written as an empty field.
    (df.write.option("sep", sep).option("quote", '"').option("escape", '"').option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


@pytest.mark.parametrize("table, columns", [("daily_prices", tables.PRICE_COLUMNS),
                                            ("patents", tables.PATENT_COLUMNS),
                                            ("assignees", ["assignee", "assignee_name"]),
                                            ("cust_records", ["cust_id", "name"])])
def test_delimited_round_trip(spark, tables_dir, scratch, table, columns):
    original = tables.read_table(spark, tables_dir, table).select(*columns)
    path = os.path.join(scratch, table)
    write_csv(original, path)
    back = tables.read_delimited(spark, path, columns)
    assert as_multiset(rows_of(back)) == as_multiset(rows_of(original))


def test_sensor_round_trip(spark, tables_dir, scratch):
    original = tables.read_table(spark, tables_dir, "sensor_readings")
    flat = original.select("key.sensor_type", "key.ts", "key.status", "value.value1", "value.value2")
    path = os.path.join(scratch, "sensors")
    (flat.write.option("sep", "\t").option("quote", "").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = tables.read_sensors(spark, path)
    assert as_multiset(rows_of(back)) == as_multiset(rows_of(original))


def test_text_round_trip(spark, tables_dir, scratch):
    # A line holding a carriage return cannot be written as one text line, so those stay out.
    values = tables.read_table(spark, tables_dir, "text_lines").select("value").where(~F.col("value").contains("\r"))
    path = os.path.join(scratch, "lines")
    values.write.text(path)
    assert as_multiset(rows_of(tables.read_lines(spark, path))) == as_multiset(rows_of(values))
