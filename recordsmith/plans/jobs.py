"""Jobs that run a query over a tables folder and write its outputs.

Text outputs are `a<TAB>b` lines without a header. Writes go through Spark's
commit protocol: a job that fails (for instance on a lookup miss) commits no
output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import sensors as sensor_ops
from recordsmith.operators import text as text_ops
from recordsmith.operators import validate
from recordsmith.operators.joins import EMPLOYEE_COLUMNS
from recordsmith.operators.upsert import CountTable
from recordsmith.plans import patents, records, stocks, text
from recordsmith.sources.landing import land
from recordsmith.sources.sinks import write_shards, write_sorted_tsv, write_table, write_tsv
from recordsmith.sources.tables import read_table

UPSERT_BATCHES = 4


def run_land(spark: SparkSession, tables: str, out: str, table: str = "text_lines", sep: str = ",", add: bool = False) -> None:
    """Build one landing table under the tables folder `out`, or add to it, from the raw files in the folder `tables`."""
    land(spark, tables, out, table, sep, add)


def run_word_count(spark: SparkSession, tables: str, out: str) -> None:
    """word<TAB>count lines sorted by word; fails if `out` exists."""
    write_sorted_tsv(text.word_count(spark, tables), out, ["word"])


def run_word_count_with_letter_counters(spark: SparkSession, tables: str, out: str) -> dict[str, int]:
    """Write word counts and return the A/B/C counters computed from the written counts.

    The text is scanned once; the counters are read off the written
    (word, count) lines, which are far smaller than the text.
    """
    counts, _ = text_ops.word_count_with_letter_counters(text.lines(spark, tables))
    write_sorted_tsv(counts, out, ["word"])
    # Words never hold a tab, so each written line splits into exactly word and count.
    parts = F.split(F.col("value"), "\t")
    written = spark.read.text(out).select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))
    letters = text_ops.initial_letter_counts(written, weight="count")
    return {r["letter"]: r["count"] for r in letters.collect()}


def run_word_count_by_initial_shard(spark: SparkSession, tables: str, out: str) -> None:
    """Six files; file n holds the words of shard n, sorted by word."""
    write_shards(text.word_count_by_initial_shard(spark, tables), out, "shard", text.SHARDS, ["word"],
                 columns=["word", "count"])


def run_word_count_hash_sharded(spark: SparkSession, tables: str, out: str) -> None:
    """Six files by hash of the word, each sorted by word."""
    write_tsv(text.word_count_hash_sharded(spark, tables), out, parts=text.SHARDS)


def run_word_count_normalized(spark: SparkSession, tables: str, out: str) -> None:
    write_sorted_tsv(text.word_count_normalized(spark, tables), out, ["word"])


def run_merge_partial_counts(spark: SparkSession, tables: str, out: str) -> None:
    write_sorted_tsv(text.merge_partial_counts(spark, tables), out, ["key"])


def run_volume_by_symbol(spark: SparkSession, tables: str, out: str) -> None:
    write_sorted_tsv(stocks.volume_by_symbol(spark, tables), out, ["symbol"])


def run_monthly_high(spark: SparkSession, tables: str, out: str) -> None:
    write_sorted_tsv(stocks.monthly_high(spark, tables), out, ["symbol", "month"])


def run_monthly_max_open_cents(spark: SparkSession, tables: str, out: str) -> None:
    """symbol.month<TAB>cents lines sorted by key."""
    rows = stocks.monthly_max_open_cents(spark, tables).select(
        F.concat_ws(".", "symbol", "month").alias("key"), "max_open_cents")
    write_sorted_tsv(rows, out, ["key"])


def run_volume_rollup(spark: SparkSession, tables: str, out: str) -> None:
    """symbol.month<TAB>volume lines and one symbol<TAB>volume line per symbol, sorted by key."""
    rows = stocks.volume_rollup(spark, tables).select(F.concat_ws(".", "symbol", "month").alias("key"), "total_volume")
    write_sorted_tsv(rows, out, ["key"])


def run_volume_subtotal_report(spark: SparkSession, tables: str, out: str) -> None:
    """One report in symbol, line order (part files follow that order)."""
    write_tsv(stocks.volume_subtotal_report(spark, tables), out)


def _written_counts(spark: SparkSession, out: str, quarantine: str) -> dict[str, int]:
    """Row counts of a load job, read from the committed tables (exact even after task retries)."""
    return {"rows": spark.read.parquet(out).count(), "quarantined": spark.read.parquet(quarantine).count()}


def run_stock_load_validated(spark: SparkSession, tables: str, out: str, quarantine: str) -> dict[str, int]:
    """Typed price table plus the quarantined rows in their original text; returns both row counts."""
    raw = stocks.raw_prices(spark, tables)
    write_table(validate.typed_prices(raw), out)
    write_table(validate.price_quarantine(raw), quarantine)
    return _written_counts(spark, out, quarantine)


def run_patent_load_validated(spark: SparkSession, tables: str, out: str, quarantine: str) -> dict[str, int]:
    """Typed patent table plus the short rows in their original text; returns both row counts."""
    raw = read_table(spark, tables, "patents")
    write_table(validate.typed_patents(raw), out)
    write_table(validate.patent_quarantine(raw), quarantine)
    return _written_counts(spark, out, quarantine)


def run_patents_per_year(spark: SparkSession, tables: str, out: str) -> None:
    """year<TAB>count lines sorted by year."""
    write_sorted_tsv(patents.patents_per_year(spark, tables), out, ["gyear"])


def run_patents_per_year_country(spark: SparkSession, tables: str, out: str) -> None:
    """year.country<TAB>count lines sorted by key."""
    rows = patents.patents_per_year_country(spark, tables).select(
        F.concat_ws(".", F.col("gyear").cast("string"), "country").alias("key"), "patent_count")
    write_sorted_tsv(rows, out, ["key"])


def run_patent_class_pairs(spark: SparkSession, tables: str, out: str) -> None:
    """patent<TAB>class id lines."""
    write_tsv(patents.patent_class_pairs(spark, tables), out, ["patent", "nclass"])


def run_patent_class_names(spark: SparkSession, tables: str, out: str, on_missing: str = "error") -> None:
    """patent<TAB>class name lines; nothing is written if a class id is missing, unless it may be `null` or `drop`."""
    write_tsv(patents.patent_class_names(spark, tables, on_missing), out)


def run_assignee_patents(spark: SparkSession, tables: str, out: str) -> None:
    """assignee name<TAB>patent lines (empty name where unknown)."""
    write_tsv(patents.assignee_patents(spark, tables), out, ["assignee_name", "patent"])


def run_employee_departments(spark: SparkSession, tables: str, out: str, on_missing: str = "error") -> None:
    """dept_name<TAB>emp_id,emp_name,dept_id lines; nothing is written on a lookup miss, unless it may be `null` or `drop`."""
    row = F.concat_ws(",", *(F.coalesce(c, F.lit("")) for c in EMPLOYEE_COLUMNS))
    write_tsv(records.employee_departments(spark, tables, on_missing), out, ["dept_name", row])


def run_customer_order_totals(spark: SparkSession, tables: str, out: str, mode: str = "overwrite") -> None:
    """name<TAB>count<TAB>total lines, total with six decimals; replaces an earlier output unless `mode` says otherwise."""
    totals = records.customer_order_totals(spark, tables)
    write_tsv(totals.select("name", "order_count", F.col("total").cast("decimal(28,6)").cast("string").alias("total")),
              out, mode=mode)


def run_sensor_type_values(spark: SparkSession, tables: str, out: str,
                           sensor_type: str = records.SENSOR_TYPE) -> None:
    """value1<TAB>value2 lines of every record of one sensor type (case ignored)."""
    sensors = read_table(spark, tables, "sensor_readings")
    write_tsv(sensor_ops.sensor_values(sensors, sensor_type), out)


def run_sorted_sensor_records(spark: SparkSession, tables: str, out: str) -> None:
    """All records in one global key order across the part files."""
    write_tsv(records.sorted_sensor_records(spark, tables), out)


def run_word_count_upsert(spark: SparkSession, tables: str, out: str) -> dict:
    """Add the words of text files that the count table at `out` doesn't hold yet.

    The table remembers file ids, so a file is counted once however often its
    folder is offered, and files that have landed since the last run are found.
    """
    table = CountTable(spark, out)
    lines = text.lines(spark, tables).withColumn("id", F.col("file_id").cast("string"))
    new = lines.join(table.applied(), "id", "left_anti")
    ids = new.select("id").distinct()
    files = ids.count()
    if files:
        table.add(ids, text_ops.word_count(new))
    return {"files": files, "version": table.version()}


def upsert_word_counts_in_batches(spark: SparkSession, lines: DataFrame, table_path: str,
                                  batches: int = UPSERT_BATCHES) -> DataFrame:
    """Apply the text files to a word-count table as `batches` groups of files, then return it.

    Files are grouped by a hash of file_id, so every file belongs to exactly
    one batch and all batches are applied; the first batch is then offered a
    second time, which the table ignores. The per-batch counts come from one
    scan and one aggregation, staged as a table partitioned by batch; each
    upsert reads only its own partition.
    """
    group = F.pmod(F.xxhash64("file_id"), F.lit(batches)).cast("int").alias("file_group")
    staged = f"{table_path.rstrip('/')}/incoming"
    per_batch = text_ops.count_words(text_ops.words(lines, keep=(group,)), by=("file_group",))
    per_batch.write.partitionBy("file_group").parquet(staged)
    incoming = spark.read.parquet(staged)
    table = CountTable(spark, f"{table_path.rstrip('/')}/table")
    ids = [f"file-group-{g}-of-{batches}" for g in range(batches)]
    for g, batch_id in enumerate(ids):
        table.upsert(batch_id, incoming.where(F.col("file_group") == g).select("word", "count"))
    table.upsert(ids[0], incoming.where(F.col("file_group") == 0).select("word", "count"))
    return table.read()
