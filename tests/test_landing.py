"""Landing tables from raw files written by the tests."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from recordsmith.__main__ import main
from recordsmith.operators.upsert import CountTable
from recordsmith.plans import jobs, text
from recordsmith.sources import landing
from recordsmith.sources.landing import land, number_lines


def test_lines_are_numbered_however_files_are_split(spark, scratch):
    texts = {"a b+c%.txt": "one two\n\n two\r\nlast", "long.txt": "".join(f"line {i} é\n" for i in range(3000)), "cr.txt": "x\ry\r"}
    raw = os.path.join(scratch, "raw")
    os.mkdir(raw)
    for name, content in texts.items():
        with open(os.path.join(raw, name), "w", encoding="utf-8", newline="") as file:
            file.write(content)
    want = {(name, i, line) for name, content in texts.items()
            for i, line in enumerate(content.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n"), 1)}
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    for size in (before, "4096"):
        spark.conf.set(key, size)
        tables = os.path.join(scratch, f"tables{size}")
        land(spark, raw, tables, "text_lines")
        spark.conf.set(key, before)
        found = spark.read.parquet(f"{tables}/text_lines.parquet").collect()
        assert len(found) == len(want) and {(r.path, r.line_no, r.value) for r in found} == want
        assert len({(r.file_id, r.path) for r in found}) == len({r.file_id for r in found}) == 3
    counts = dict(text.word_count(spark, tables).collect())
    assert counts["two"] == 2 and counts["line"] == 3000


def test_files_that_land_later_are_counted_once(spark, scratch):
    raw, table = os.path.join(scratch, "raw"), os.path.join(scratch, "counts")
    os.mkdir(raw)

    def add(name, content):
        with open(os.path.join(raw, name), "w", encoding="utf-8") as file:
            file.write(content)
        main(["land", "--tables", raw, "--out", scratch, "--add"])
        jobs.run_word_count_upsert(spark, scratch, table)
        return dict(CountTable(spark, table).read().collect())

    assert add("b.txt", "old\n" * 3) == {"old": 3}
    assert add("c.txt", "old new\n") == {"old": 4, "new": 1}
    # A larger file is read first, which must not change what the others are known by.
    assert add("a.txt", "new\n" * 500) == {"old": 4, "new": 501}
    assert jobs.run_word_count_upsert(spark, scratch, table)["files"] == 0
    with pytest.raises(AnalysisException):
        land(spark, raw, scratch, "text_lines")


def test_lines_are_not_shuffled_to_number_them(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w", encoding="utf-8") as file:
        file.write("one\ntwo\n")
    plan = number_lines(spark.read.text(scratch), scratch)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_paths_with_the_same_id_stop_the_job(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "file_id", lambda path: F.length(path).cast("long"))
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write("x\n")
    with pytest.raises(ValueError, match="same file id"):
        land(spark, scratch, os.path.join(scratch, "tables"), "text_lines")
