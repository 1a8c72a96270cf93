"""Output order and distribution: sorted results and numbered shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, *keys, within_partitions: bool = False) -> DataFrame:
    """Rows in key order (byte order for text; structs compare field by field).

    A global sort range-partitions by sampled key boundaries; with
    `within_partitions` each partition is sorted where it is, with no shuffle.
    """
    return df.sortWithinPartitions(*keys) if within_partitions else df.orderBy(*keys)


def place_in_shards(df: DataFrame, shard_col: str, shards: int, *sort_keys) -> DataFrame:
    """Partition n holds exactly the rows whose `shard_col` is n, each partition sorted.

    `repartitionById` uses the shard number as the partition number; a hash
    repartition would hash the number again and could merge shards.
    """
    return df.repartitionById(shards, F.col(shard_col)).sortWithinPartitions(*sort_keys)


def hash_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """`shards` partitions by a hash of `key`, each sorted by it; a key lives in one partition."""
    return df.repartition(shards, key).sortWithinPartitions(key)
