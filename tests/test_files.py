"""Raw delimited and text files: readers, lookups from files, sinks and round trips.

All file contents are invented for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from recordsmith.operators import counts as count_ops
from recordsmith.operators import layout, lookups, sensors as sensor_ops
from recordsmith.operators import patents as patent_ops
from recordsmith.operators import stocks as stock_ops
from recordsmith.operators import text as text_ops
from recordsmith.operators import validate
from recordsmith.sources import sinks, tables

from helpers import rows_of


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


STOCK_CSV = """exchange,stock_symbol,date,stock_price_open,stock_price_high,stock_price_low,stock_price_close,stock_volume,stock_price_adj_close
NASDAQ,ZQXA,2010-02-04,31.47,31.55,31.02,31.10,1207300,31.10
NASDAQ,ZQXA,2010-02-09,21.50,22.00,21.00,21.10,300000,21.10
NASDAQ,ZQXA,2010-01-29,19.99,20.10,19.50,20.00,300001,20.00
exchange,stock_symbol,date,stock_price_open,stock_price_high,stock_price_low,stock_price_close,stock_volume,stock_price_adj_close
NASDAQ,AB.C,2010-02-04,4.20,4.50,4.10,4.30,2000000000,4.30
NASDAQ,AB.C,2010-02-09,4.10,4.40,4.00,4.20,2000000000,4.20
NASDAQ,ZQXA,bad-date,1.00,1.00,1.00,1.00,5,1.00
"""

def patent_line(**fields):
    """One line of a patent file; fields that aren't given are empty."""
    return ",".join(str(fields.get(column, "")) for column in tables.PATENT_COLUMNS)


PATENTS_CSV = "\n".join([
    ",".join(f'"{column.upper()}"' for column in tables.PATENT_COLUMNS),
    patent_line(patent=5200400, gyear=1988, gdate=10402, appyear=1986, country='"JP"', postate='""', nclass=414, claims=12),
    patent_line(patent=5200977, gyear=1988, gdate=10423, country='"US"', postate='"OR"', assignee=7031, nclass=95, ratiocit=0.75),
    patent_line(patent=5733010, gyear=1996, gdate=13304, appyear=1993, country='"US"', postate='"NM"', nclass=341, cmade=8),
    patent_line(patent=5733011, gyear=1996, gdate=13304, country='"NL"', nclass=341, cat=2, subcat=22),
    patent_line(patent=5733012, gyear=1996, gdate=13311, country='"NL"', nclass=52, cat=6),
    "5733999,1996,,,", ""])


def test_stock_file_end_to_end(spark, scratch):
    raw = tables.read_prices(spark, write(scratch, "stock.csv", STOCK_CSV))
    prices = validate.typed_prices(raw)
    assert sorted(rows_of(stock_ops.volume_by_symbol(prices))) == [("AB.C", 4000000000), ("ZQXA", 1807306)]
    assert sorted(rows_of(stock_ops.monthly_high(prices))) == [
        ("AB.C", "2010-02", 4.5), ("ZQXA", "2010-01", 20.1), ("ZQXA", "2010-02", 31.55)]
    assert rows_of(validate.price_quarantine(raw).select("date")) == [("bad-date",)]


def test_patent_file_with_quoted_header_and_short_row(spark, scratch):
    raw = tables.read_patents(spark, write(scratch, "patents.csv", PATENTS_CSV))
    typed = validate.typed_patents(raw)
    assert sorted(rows_of(patent_ops.patents_per_year(typed))) == [(1988, 2), (1996, 3)]
    assert sorted(rows_of(patent_ops.patents_per_year_country(typed))) == [
        (1988, "JP", 1), (1988, "US", 1), (1996, "NL", 2), (1996, "US", 1)]
    # A quoted empty field is "", an unquoted one NULL.
    assert rows_of(typed.where("patent = 5200400").select("postate", "assignee")) == [("", None)]
    assert [r["patent"] for r in validate.patent_quarantine(raw).collect()] == ["5733999"]


def test_lookup_from_tab_file_with_int_keys(spark, scratch):
    path = write(scratch, "classes.tsv", "Class\tTitle\n095\tOld name\n414\tCargo lifts\n95\tGreenhouses\n")
    got = rows_of(lookups.load_lookup(spark, path, "class_id", "class_name", sep="\t", int_keys=True))
    assert sorted(got) == [(95, "Greenhouses"), (414, "Cargo lifts")]


def test_lookup_last_line_wins_across_many_splits(spark, scratch):
    body = "".join(f"{i % 50},name-{i}\n" for i in range(20000))
    path = write(scratch, "dept.csv", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = tables.read_lookup_file(spark, path, "dept_id", "dept_name")
        assert raw.rdd.getNumPartitions() > 10
        got = dict(rows_of(lookups.build_lookup(raw, "dept_id", "dept_name")))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {str(k): f"name-{19950 + k}" for k in range(50)}


def test_empty_lookup_file_fails(spark, scratch):
    path = write(scratch, "empty.csv", "Class,Title\n")
    with pytest.raises(lookups.EmptyLookupError):
        lookups.load_lookup(spark, path, int_keys=True)


def test_quoted_commas_stay_in_their_field(spark, scratch):
    path = write(scratch, "assignees.csv", '0042,"Acme, Inc."\n77,No Patents Ltd\n')
    got = rows_of(tables.read_delimited(spark, path, ["assignee", "assignee_name"]))
    assert got == [("0042", "Acme, Inc."), ("77", "No Patents Ltd")]


def test_sensor_file(spark, scratch):
    path = write(scratch, "sensors.tsv", "a\t9\ton\t1\t2\nA\t5\toff\t3\t4\textra\nb\t1\ton\t5\t6\na\t10\ton\t1\t2\nc\t3\n")
    sensors = tables.read_sensors(spark, path)
    assert sorted(rows_of(sensor_ops.sensor_values(sensors, "a"))) == [("1", "2"), ("1", "2"), ("3", "4")]
    keys = [r[:2] for r in rows_of(sensor_ops.sorted_records(sensors))]
    assert keys == [("A", "5"), ("a", "10"), ("a", "9"), ("b", "1"), ("c", "3")]
    assert rows_of(sensors.where("key.sensor_type = 'c'").select("key.status", "value.value1")) == [(None, None)]


def test_text_file_word_count_and_merge(spark, scratch):
    path = write(scratch, "words.txt", "Apple apple, Bear\nbear\t cat—Cat\n\ndon't C# bear\n")
    lines = tables.read_lines(spark, path)
    assert dict(rows_of(text_ops.word_count(lines)))["bear"] == 2
    counts = write(scratch, "counts.tsv", "1963.US\t2\n1963.BE\t1\n1963.US\t3\nno-tab\n1964.US\tx\n")
    assert sorted(rows_of(count_ops.merge_partial_counts(tables.read_lines(spark, counts)))) == [
        ("1963.BE", 1), ("1963.US", 5)]


def test_tsv_round_trip_keeps_nulls_in_place(spark, scratch):
    df = spark.createDataFrame([("a", None, "c"), ("d", "e", None)], "x string, y string, z string")
    out = os.path.join(scratch, "rt")
    sinks.write_tsv(df, out)
    back = spark.read.option("sep", "\t").schema("x string, y string, z string").csv(out)
    # Empty fields come back NULL, and later fields stay in their columns.
    assert sorted(rows_of(back), key=str) == sorted([("a", None, "c"), ("d", "e", None)], key=str)


def test_sort_by_key_and_shards(spark):
    df = spark.createDataFrame([(s, w) for s, w in [(2, "b"), (0, "z"), (2, "a"), (5, "q"), (0, "c")]],
                               "shard int, word string")
    placed = layout.place_in_shards(df, "shard", 6, "word")
    parts = placed.select(F.spark_partition_id().alias("p"), "shard", "word").collect()
    assert all(r["p"] == r["shard"] for r in parts)
    assert [r["word"] for r in layout.sort_by_key(df, "word").collect()] == ["a", "b", "c", "q", "z"]


def test_drop_malformed(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "n int, s string")
    assert rows_of(validate.drop_malformed(df, ["n", "s"])) == [(1, "a")]
    with pytest.raises(Exception, match="required"):
        validate.drop_malformed(df, ["n", "s"], strict=True).collect()
