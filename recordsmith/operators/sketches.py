"""Approximate and frequency summaries built from mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# log2 of the HyperLogLog register count: 2^14 registers give a relative
# standard error of about 0.8%, so a 5% bound sits more than six errors out.
HLL_LG_K = 14
MERGE_GROUPS = 256


def distinct_estimate(column: str, lg_k: int = HLL_LG_K):
    """HyperLogLog estimate of the distinct values of `column` (an aggregate expression).

    The DataSketches HLL keeps its registers in one compact object per task,
    merged without shuffling the values; small sets are counted exactly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint")


def approx_distinct(df: DataFrame, column: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One-row estimate of the number of distinct values of `column`.

    The tasks' sketches are merged in groups first, so that the last task gets a
    bounded number of them.
    """
    merged = (df.select(column, (F.spark_partition_id() % MERGE_GROUPS).alias("_group"))
              .groupBy("_group").agg(F.hll_sketch_agg(column, lg_k).alias("_sketch")))
    return merged.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch")), F.lit(0)).cast("bigint").alias(alias))


def frequent_items(df: DataFrame, column: str, share: float,
                         count_alias: str = "estimated_count") -> DataFrame:
    """Items making up at least `share` of all rows, with exact counts.

    Counts are combined map-side and reduced per item; N is a scalar subquery
    over the same reduced counts (it reads the same shuffle output).
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c")).scalar()
    return (counts.where(F.col("_c") >= total * F.lit(share))
            .select(column, F.col("_c").cast("bigint").alias(count_alias)))
