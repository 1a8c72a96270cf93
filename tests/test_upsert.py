"""The keyed count table: batches merge once, in any order."""

import os

from pyspark.sql import functions as F

from recordsmith.operators import text as ops
from recordsmith.operators.upsert import CountTable
from recordsmith.plans.jobs import upsert_word_counts_in_batches

from helpers import as_multiset, rows_of


def test_batches_in_any_order_and_reapplied_equal_word_count(spark, sf0001, scratch):
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    table = CountTable(spark, os.path.join(scratch, "wc"))
    parity = F.col("file_id") % 2
    assert table.upsert("odd-files", ops.word_count(lines.where(parity == 1)))
    assert table.upsert("even-files", ops.word_count(lines.where(parity == 0)))
    assert not table.upsert("odd-files", ops.word_count(lines.where(parity == 1)))
    assert {r.id for r in table.applied().collect()} == {"odd-files", "even-files"}
    # A new job on the same table (a restart) reads the log and skips the batch too.
    restarted = CountTable(spark, os.path.join(scratch, "wc"))
    assert not restarted.upsert("even-files", ops.word_count(lines.where(parity == 0)))
    assert as_multiset(rows_of(table.read())) == as_multiset(rows_of(ops.word_count(lines)))


def test_empty_table_reads_empty(spark, scratch):
    assert CountTable(spark, os.path.join(scratch, "none")).read().count() == 0


def test_grouped_file_batches(spark, sf0001, scratch):
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    got = upsert_word_counts_in_batches(spark, lines, os.path.join(scratch, "t"), batches=3)
    assert as_multiset(rows_of(got)) == as_multiset(rows_of(ops.word_count(lines)))


def test_half_written_batches_are_not_read_and_folding_changes_nothing(spark, scratch, monkeypatch):
    from recordsmith.operators import upsert
    monkeypatch.setattr(upsert, "FOLD_EVERY", 2)
    table = CountTable(spark, os.path.join(scratch, "t"))
    one = spark.createDataFrame([("a", 1)], "word string, count long")
    for n in range(5):
        assert table.upsert(f"b{n}", one)
    one.write.parquet(os.path.join(scratch, "t/batches/000000009-x/counts"))
    os.remove(os.path.join(scratch, "t/batches/000000009-x/counts/_SUCCESS"))
    assert dict(table.read().collect()) == {"a": 5} and table.version() == 5
    assert len(os.listdir(os.path.join(scratch, "t/folded"))) == 2
