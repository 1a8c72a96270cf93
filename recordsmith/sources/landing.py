"""Landing tables built from folders of raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.session import fresh_state_folder
from recordsmith.sources.files import exists, qualified
from recordsmith.sources.tables import LANDING_SCHEMAS, read_delimited, read_sensors, read_table, table_path

# Text scans split by row group; small ones let many tasks share the tokenizing.
TEXT_BLOCK_BYTES = 32 * 1024 * 1024


def file_id(path: Column) -> Column:
    """The id of a file, which follows from its path alone."""
    return F.xxhash64(path)


def number_lines(raw: DataFrame, folder: str, known: DataFrame | None = None) -> DataFrame:
    """Add file_id, path (relative to `folder`) and line_no, counted from 1 in each file.

    A file may be read in several splits: ids grow by one within a split, and each
    split's lines start after those of the splits before it. One row per split is
    stored and joined; Spark broadcasts these rows while they are small, so the lines
    stay where they were read. `raw` must come straight from a reader of files.
    Files whose path `known` (file_id, path) lists are left out. Two paths with the
    same id stop the job.
    """
    spark = raw.sparkSession
    root = qualified(spark, folder)
    file = F.regexp_replace(F.col("_metadata.file_path"), r"^file:/+", "file:/")
    rows = raw.select("*", file.alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_id"))
    splits = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_start")) - F.col("_lines")
    begin = len(root.replace("file:///", "file:/")) + 2
    path = F.url_decode(F.replace(F.expr(f"substring(_file, {begin})"), F.lit("+"), F.lit("%2B")))
    splits = splits.select("_file", "_start", (before - F.col("_first") + 1).alias("_offset"), path.alias("path"))
    state = fresh_state_folder(spark, "file_splits")
    splits.withColumn("file_id", file_id(F.col("path"))).write.parquet(state)
    splits = spark.read.parquet(state)
    files = splits.select("file_id", "path")
    if known is not None:
        files = files.union(known.select("file_id", "path"))
        splits = splits.join(known.select("path").distinct(), "path", "left_anti")
    clash = files.groupBy("file_id").agg(F.min("path").alias("a"), F.max("path").alias("b")).where("a <> b").first()
    if clash:
        raise ValueError(f"{clash.a} and {clash.b} have the same file id; rename one of them")
    return rows.join(splits, ["_file", "_start"]).select(
        "file_id", "path", (F.col("_id") + F.col("_offset")).alias("line_no"), *raw.columns)


def land(spark: SparkSession, folder: str, tables: str, name: str, sep: str = ",", add: bool = False) -> None:
    """Write the landing table `name` of the tables folder from the raw files in `folder`.

    Text lines end at a line feed, a carriage return or both. Fields of delimited
    files are kept as text; headers stay in as rows. Lookup files get line numbers.

    An existing table is refused unless `add` is set. Then text files whose path it
    doesn't hold yet are added to it. Other tables take all rows of the folder, which
    must hold new files only; lookup tables are always written anew, because the order
    of their lines counts.
    """
    columns = LANDING_SCHEMAS[name].fieldNames()
    known = None
    if add and exists(spark, table_path(tables, name)):
        if name == "text_lines":
            known = read_table(spark, tables, name).select("file_id", "path").distinct()
        elif "line_no" in columns:
            raise ValueError(f"{name} can't be added to; land all of its files into a new table")
    if name == "sensor_readings":
        rows = read_sensors(spark, folder)
    elif name == "text_lines":
        rows = number_lines(spark.read.text(folder), folder, known)
    elif name == "partial_counts":
        rows = spark.read.text(folder)
    else:
        rows = read_delimited(spark, folder, [c for c in columns if c != "line_no"], sep, quoted=sep == ",")
        rows = number_lines(rows, folder) if "line_no" in columns else rows
    writer = rows.select(*columns).write.option("parquet.block.size", str(TEXT_BLOCK_BYTES))
    writer.mode("append" if add else "errorifexists").parquet(table_path(tables, name))
