"""Gaps, blanks and dominating values in every column of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordsmith.functions.text import is_blank

#: Bytes of rows whose values are counted at once before the shuffle.
PORTION = 32 << 20
#: Cells for each partition after the shuffle.
CELLS = 1 << 20


def leaves(schema: StructType, within: str = "") -> list[str]:
    """Names of all columns; the fields of a struct are columns of their own, such as `key.ts`."""
    return [name for field in schema for name in (
        leaves(field.dataType, f"{within}{field.name}.") if isinstance(field.dataType, StructType) else [within + field.name])]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PORTION:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _counted(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each value occurs in each column of a portion."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            for name, values in zip(columns, rows.columns):
                found = pc.value_counts(values)
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(found)), found.field("values"), found.field("counts")], ["column_name", "value", "n"])
    return counts


def value_counts(table: DataFrame) -> DataFrame:
    """(column_name, value, n) for every different value of each column, as text; every column has a row, if one with n = 0.

    Values are counted in portions before the shuffle and added up in partitions of
    a fixed number of cells, so a task's memory doesn't grow with the table.
    """
    columns = leaves(table.schema)
    listed = table.sparkSession.createDataFrame([(c, None, 0) for c in columns], "column_name string, value string, n long")
    counts = table.select(*(F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns))).mapInArrow(_counted(columns), listed.schema)
    partitions = table.count() * len(columns) // CELLS + 1
    return counts.unionByName(listed).repartition(partitions, "column_name", "value").groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def profile(counts: DataFrame, *by: str) -> DataFrame:
    """Rows, NULLs, blanks, different values and the most frequent value of each column, from its value counts.

    Of equally frequent values the first in code-point order is the top one. A value
    that fills a third of a table is counted before the shuffle, like any other.
    """
    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("order"), "value")))
    found = counts.groupBy(*by, "column_name").agg(
        F.sum("n").alias("row_count"), total(F.col("value").isNull()).alias("null_count"), total(is_blank("value")).alias("blank_count"),
        F.count("value").alias("distinct_count"), top.alias("top"))
    return found.select(*by, "column_name", "row_count", "null_count", "blank_count", "distinct_count", F.col("top.value").alias("top_value"),
                        F.coalesce(-F.col("top.order"), F.lit(0)).alias("top_count"))
