"""Streaming jobs: results equal the batch queries, and stop/restart loses or repeats nothing."""

import os

import pytest
from pyspark.sql import functions as F

from recordsmith.plans import patents, stocks, text
from recordsmith.streaming import jobs as streaming

from helpers import as_multiset, rows_of


def land_in_pieces(spark, tables, table, folder, pieces=4):
    """Copy a landing table into `pieces` files in arrival order, late rows last."""
    df = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
    df.repartition(pieces).write.parquet(folder)
    return folder


def test_new_files_are_added_once(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet"))
    landing = os.path.join(scratch, "landing")
    first, second = lines.where(F.col("file_id") % 2 == 0), lines.where(F.col("file_id") % 2 == 1)
    first.write.parquet(landing)
    state = os.path.join(scratch, "state")
    streaming.run_available(spark, "word_count", landing, state)
    second.write.mode("append").parquet(landing)
    got = streaming.run_available(spark, "word_count", landing, state)
    assert as_multiset(rows_of(got)) == as_multiset(rows_of(text.word_count(spark, sf001)))


def test_compacted_result_equals_batch(spark, sf001, scratch):
    source = land_in_pieces(spark, sf001, "text_lines", os.path.join(scratch, "landing"), pieces=5)
    state = os.path.join(scratch, "state")
    got = streaming.run_available(spark, "word_count", source, state, max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(os.path.join(state, "output", "snapshots", "through=3"))
    assert as_multiset(rows_of(got)) == as_multiset(rows_of(text.word_count(spark, sf001)))


def test_late_rows_still_count(spark, sf001, scratch):
    prices = spark.read.parquet(os.path.join(sf001, "daily_prices.parquet"))
    landing = os.path.join(scratch, "landing")
    prices.where("date >= '2006'").write.parquet(landing)
    state = os.path.join(scratch, "state")
    streaming.run_available(spark, "monthly_high", landing, state)
    # Rows for years long closed arrive afterwards (and rows whose date is not text-comparable).
    prices.where("NOT (date >= '2006') OR date IS NULL").write.mode("append").parquet(landing)
    got = streaming.run_available(spark, "monthly_high", landing, state)
    assert as_multiset(rows_of(got)) == as_multiset(rows_of(stocks.monthly_high(spark, sf001)))


def test_stream_starts_on_an_empty_landing_folder(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    state = os.path.join(scratch, "state")
    empty = streaming.run_available(spark, "volume_by_symbol", landing, state)
    assert empty.count() == 0 and empty.columns == ["symbol", "total_volume"]
    spark.read.parquet(os.path.join(sf001, "daily_prices.parquet")).write.mode("append").parquet(landing)
    got = streaming.run_available(spark, "volume_by_symbol", landing, state)
    assert as_multiset(rows_of(got)) == as_multiset(rows_of(stocks.volume_by_symbol(spark, sf001)))


def test_streaming_command_line_once(spark, sf001, scratch):
    from recordsmith.streaming.__main__ import main
    source = land_in_pieces(spark, sf001, "patents", os.path.join(scratch, "landing"), pieces=2)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    main(["patents_per_year", "--source", source, "--output", out, "--checkpoint", ck, "--once"])
    got = streaming.result(spark, "patents_per_year", out)
    assert as_multiset(rows_of(got)) == as_multiset(rows_of(patents.patents_per_year(spark, sf001)))


def test_reader_ignores_half_written_snapshots_and_replayed_batches(spark, scratch):
    from recordsmith.streaming.runtime import KeyedUpdates, read_keyed_result
    out = os.path.join(scratch, "out")
    sink = KeyedUpdates(out, ["k"], ["v"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)]]
    for n, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, "k string, v long"), n)
    sink(spark.createDataFrame(batches[2], "k string, v long"), 2)
    want = {"a": 2, "b": 1, "c": 1}
    assert dict(read_keyed_result(spark, out, ["k"], ["v"]).collect()) == want
    half = os.path.join(out, "snapshots/through=3/attempt=half")
    spark.createDataFrame([("a", 2)], "k string, v long").write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert dict(read_keyed_result(spark, out, ["k"], ["v"]).collect()) == want
