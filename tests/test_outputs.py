"""Written outputs: line format, order, shards and failure behaviour."""

import glob
import os

import pytest

from recordsmith.operators.upsert import CountTable
from recordsmith.plans import jobs
from recordsmith.plans.reports import text_reports
from recordsmith.sources.tables import PATENT_COLUMNS, PRICE_COLUMNS

from helpers import duckdb_over, sql_rows
from recordsmith.plans import text as text_plans


def part_files(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def read_lines(path):
    with open(path, encoding="utf-8") as fh:
        return [line.rstrip("\n") for line in fh]


def all_lines(folder):
    return [line for f in part_files(folder) for line in read_lines(f)]


def test_word_count_written_sorted_and_refuses_existing_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "wc")
    jobs.run_word_count(spark, sf0001, out)
    lines = all_lines(out)
    words = [line.split("\t")[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    want = {w: c for w, c in sql_rows(duckdb_over(sf0001), text_plans.WORD_COUNT_SQL)}
    assert {line.split("\t")[0]: int(line.split("\t")[1]) for line in lines} == want
    with pytest.raises(Exception):
        jobs.run_word_count(spark, sf0001, out)


def test_initial_shards_are_files_by_number_each_sorted(spark, sf0001, scratch):
    out = os.path.join(scratch, "shards")
    jobs.run_word_count_by_initial_shard(spark, sf0001, out)
    files = part_files(out)
    assert len(files) == 6
    for path in files:
        n = int(os.path.basename(path).split("-")[1])  # part-0000n-...: the file's number
        words = [line.split("\t")[0] for line in read_lines(path)]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        assert all(ord(w.lower()[0]) % 6 == n for w in words)


def test_hash_shards_hold_each_word_once_sorted(spark, sf0001, scratch):
    out = os.path.join(scratch, "hashed")
    jobs.run_word_count_hash_sharded(spark, sf0001, out)
    files = part_files(out)
    assert len(files) == 6
    seen = []
    for path in files:
        words = [line.split("\t")[0] for line in read_lines(path)]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        seen += words
    assert len(seen) == len(set(seen))


def test_letter_counters_reported_with_the_job(spark, sf001, scratch):
    out = os.path.join(scratch, "wcl")
    counters = jobs.run_word_count_with_letter_counters(spark, sf001, out)
    want = dict(sql_rows(duckdb_over(sf001), text_plans.INITIAL_LETTER_COUNTS_SQL))
    assert counters == want


def test_lookup_miss_commits_no_output(spark, sf001, scratch):
    # At this scale some employees carry padded or unknown department ids.
    out = os.path.join(scratch, "emp")
    with pytest.raises(Exception, match="department: no entry for id"):
        jobs.run_employee_departments(spark, sf001, out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    assert part_files(out) == []


def test_customer_totals_use_six_decimals_and_replace_an_earlier_output(spark, sf0001, scratch):
    out = os.path.join(scratch, "cust")
    jobs.run_customer_order_totals(spark, sf0001, out)
    jobs.run_customer_order_totals(spark, sf0001, out)
    with pytest.raises(Exception):
        jobs.run_customer_order_totals(spark, sf0001, out, mode="errorifexists")
    lines = all_lines(out)
    assert lines and all(len(line.split("\t")) == 3 for line in lines)
    assert all(len(line.split("\t")[2].split(".")[1]) == 6 for line in lines)


def test_subtotal_report_written_in_order(spark, sf0001, scratch):
    out = os.path.join(scratch, "report")
    jobs.run_volume_subtotal_report(spark, sf0001, out)
    keys = [(line.split("\t")[0], int(line.split("\t")[4])) for line in all_lines(out)]
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))


def test_validated_loads_write_table_and_quarantine(spark, sf0001, scratch):
    counts = jobs.run_stock_load_validated(spark, sf0001, os.path.join(scratch, "prices"), os.path.join(scratch, "pq"))
    jobs.run_patent_load_validated(spark, sf0001, os.path.join(scratch, "patents"), os.path.join(scratch, "tq"))
    assert counts["rows"] == spark.read.parquet(os.path.join(scratch, "prices")).count() > 0
    assert counts["quarantined"] == spark.read.parquet(os.path.join(scratch, "pq")).count()
    quarantined = spark.read.parquet(os.path.join(scratch, "tq"))
    assert quarantined.where("gdate IS NOT NULL").count() == 0


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from recordsmith.__main__ import main
    out = os.path.join(scratch, "cli")
    main(["volume_by_symbol", "--tables", sf0001, "--out", out])
    symbols = [line.split("\t")[0] for line in all_lines(out)]
    assert symbols and symbols == sorted(symbols)


def _jobs():
    from recordsmith.__main__ import available_jobs
    return available_jobs()


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_every_job_writes_its_output(spark, sf0001, scratch, name):
    from recordsmith.__main__ import main
    out = os.path.join(scratch, name)
    args = [name, "--tables", sf0001, "--out", out, "--quarantine", os.path.join(scratch, "quarantine")]
    try:
        main(args)
    except Exception as exc:
        # Lookup-miss jobs may fail by design; then nothing is committed.
        assert "no entry for id" in str(exc)
        assert not os.path.exists(os.path.join(out, "_SUCCESS"))
        return
    if name in ("word_count_upsert", "land"):  # they write folders of tables
        return
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_upsert_job_counts_each_file_once(spark, scratch):
    """A file that lands in a folder already counted is added; the others are not counted again."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    schema = "file_id long, path string, line_no long, value string"
    table = os.path.join(landing, "text_lines.parquet")
    spark.createDataFrame([(1, "a", 1, "x y x")], schema).write.parquet(table)
    assert jobs.run_word_count_upsert(spark, landing, out) == {"files": 1, "version": 1}
    assert jobs.run_word_count_upsert(spark, landing, out) == {"files": 0, "version": 1}
    spark.createDataFrame([(2, "b", 1, "y z")], schema).write.mode("append").parquet(table)
    assert jobs.run_word_count_upsert(spark, landing, out) == {"files": 1, "version": 2}
    assert dict(CountTable(spark, out).read().collect()) == {"x": 2, "y": 2, "z": 1}


def small_tables(spark, scratch):
    """Hand-written landing tables: two words, three employees (one of an unknown department), two prices, two orders."""
    folder = os.path.join(scratch, "tables")
    for name, schema, rows in [
        ("text_lines", "file_id long, path string, line_no long, value string", [(1, "a", 1, "bee cat bee")]),
        ("employees", "emp_id string, emp_name string, dept_id string", [("1", "Ann", "10"), ("2", "Bo", "99"), ("3", "Cy", "10")]),
        ("departments", "dept_id string, dept_name string, line_no long", [("10", "Ops", 1)]),
        ("cust_records", "cust_id string, name string", [("7", "Di")]),
        ("order_records", "cust_id string, order_ref string, amount string", [("7", "a", "0.0000005"), ("7", "b", "0.0000005"), ("7", "c", "5\n")]),
        ("daily_prices", ", ".join(f"{c} string" for c in PRICE_COLUMNS), [
            ("NYSE", "AB", "2010-02-04", "20.83999999999", "21", "20", "20", "300001", "20"),
            ("NYSE", "AB", "2010-03-04", "7", "8", "6", "7", "9", "7")]),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_written_lines(spark, scratch):
    tables = small_tables(spark, scratch)

    def written(job, **options):
        out = os.path.join(scratch, f"{job.__name__}{len(options)}")
        job(spark, tables, out, **options)
        return all_lines(out)
    assert written(jobs.run_word_count) == ["bee\t2", "cat\t1"]
    assert written(jobs.run_monthly_max_open_cents) == ["AB.2010-02\t2083"]
    assert written(jobs.run_volume_rollup) == ["AB\t300010", "AB.2010-02\t300001", "AB.2010-03\t9"]
    assert written(jobs.run_customer_order_totals) == written(jobs.run_customer_order_totals) == ["Di\t2\t0.000001"]
    assert sorted(written(jobs.run_employee_departments, on_missing="null")) == ["\t2,Bo,99", "Ops\t1,Ann,10", "Ops\t3,Cy,10"]


def test_reports_hold_a_line_per_row(spark, scratch):
    tables = small_tables(spark, scratch)
    patent = {"patent": "11", "gdate": "1", "nclass": "002"}
    rows = [tuple((patent | own).get(c) for c in PATENT_COLUMNS) for own in ({}, {"patent": "12", "nclass": "999"})]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PATENT_COLUMNS)).write.parquet(f"{tables}/patents.parquet")
    spark.createDataFrame([("2", "Toys", 1)], "class_id string, class_name string, line_no long").write.parquet(
        f"{tables}/patent_classes.parquet")
    found = sorted(tuple(r) for r in text_reports(spark, tables).collect())
    assert found == [
        ("class_name", "11\tToys"), ("class_name", "12\t"), ("employee", "Ops\t1,Ann,10"), ("employee", "Ops\t3,Cy,10"),
        ("max_open", "AB.2010-02\t2083"), ("patent_class", "11\t2"), ("patent_class", "12\t999"),
        ("volume", "AB\t300010"), ("volume", "AB.2010-02\t300001"), ("volume", "AB.2010-03\t9")]


def test_shards_without_words_have_files(spark, scratch):
    tables = small_tables(spark, scratch)
    for job in (jobs.run_word_count_by_initial_shard, jobs.run_word_count_hash_sharded):
        out = os.path.join(scratch, job.__name__)
        job(spark, tables, out)
        assert [os.path.basename(f)[:10] for f in part_files(out)] == [f"part-{n:05d}" for n in range(6)]
        assert sorted(all_lines(out)) == ["bee\t2", "cat\t1"]


def test_failed_job_can_run_again_to_the_same_folder(spark, scratch):
    tables, out = small_tables(spark, scratch), os.path.join(scratch, "out")
    with pytest.raises(Exception, match="no entry for id '99'"):
        jobs.run_employee_departments(spark, tables, out)
    jobs.run_employee_departments(spark, tables, out, on_missing="drop")
    assert len(all_lines(out)) == 2


def test_load_job_without_quarantine_stops_before_writing(scratch):
    from recordsmith.__main__ import main
    with pytest.raises(SystemExit):
        main(["stock_load_validated", "--tables", scratch, "--out", os.path.join(scratch, "typed")])
    assert not os.path.exists(os.path.join(scratch, "typed"))
