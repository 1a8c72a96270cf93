"""Text outputs: tab-separated lines, sharded files and ordered reports.

Each writer goes through the job-commit protocol, so a retried task never
duplicates a file. The empty folder that a failed job would leave is removed if
this run made it, so the job can be run again to the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.sources.files import add_missing_parts, exists, remove_if_empty


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def _write_lines(lines: DataFrame, path: str, mode: str) -> None:
    spark = lines.sparkSession
    new = not exists(spark, path)
    try:
        lines.write.mode(mode).text(path)
    except Exception:
        if new:
            remove_if_empty(spark, path)
        raise


def tsv_lines(df: DataFrame, columns: list | None = None) -> DataFrame:
    """One `value` line per row, fields joined by tabs; NULL fields are written empty.

    NULLs are replaced before joining because concat_ws skips NULL fields,
    which would shift every later field one column to the left.
    """
    cols = columns or df.columns
    return df.select(F.concat_ws("\t", *[_text(c) for c in cols]).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: list | None = None, mode: str = "errorifexists",
              parts: int = 0) -> None:
    """Write rows as `a<TAB>b...` text lines without a header.

    The default mode fails if the folder exists; a caller may pass Spark's
    "overwrite" to have an earlier output replaced.
    The partitioning and in-partition order of `df` are kept, so a globally
    sorted DataFrame is written as sorted part files. With `parts`, so many
    numbered files are there even where partitions are empty.
    """
    _write_lines(tsv_lines(df, columns), path, mode)
    add_missing_parts(df.sparkSession, path, parts)


def write_sorted_tsv(df: DataFrame, path: str, sort_by: list, columns: list | None = None,
                     mode: str = "errorifexists") -> None:
    """Write lines in one global order of `sort_by` (range-partitioned part files)."""
    _write_lines(tsv_lines(df.orderBy(*sort_by), columns), path, mode)


def write_shards(df: DataFrame, path: str, shard_col: str, shards: int, sort_by: list,
                 columns: list | None = None, mode: str = "errorifexists") -> None:
    """Write shard n as part file n, each file sorted by `sort_by`.

    `repartitionById` places rows by the shard number itself (no second
    hash), so every shard lands in exactly the file with its number; files of
    empty shards are still written.
    """
    from recordsmith.operators.layout import place_in_shards
    cols = columns or [c for c in df.columns if c != shard_col]
    placed = place_in_shards(df, shard_col, shards, *sort_by)
    write_tsv(placed, path, cols, mode, parts=shards)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list | None = None) -> None:
    """Write a typed Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
