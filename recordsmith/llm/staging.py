"""Keep intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordsmith.session import checkpoint_root, scratch_folder, staged

__all__ = ["checkpoint_root", "staged", "stored"]


def stored(df: DataFrame) -> DataFrame:
    """Like `staged`, for results of many rows: they are kept as compressed Parquet until the program ends."""
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.parquet(f"{folder}/rows")
