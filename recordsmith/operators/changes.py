"""What has changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def changed_keys(old: DataFrame, new: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """(key, change, old_rows, new_rows) of every key whose rows differ between two versions with the same columns.

    `change` is `added`, `removed` or `changed`. Rows are equal if all fields are, NULL
    to NULL; how often a row occurs matters, its place doesn't. Each version is first
    reduced to two 64-bit checksums per bucket of keys, and rows are only compared in the
    buckets that differ, so a table that has hardly changed is hardly shuffled.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    content = [part for c in sorted(old.columns) for part in (c, F.isnull(c))]  # hashes alone pass over NULL

    def sums(rows: DataFrame) -> DataFrame:
        # Sums of hashes don't depend on the order of rows; in decimals they can't overflow.
        hashes = (F.xxhash64(*content), F.xxhash64(F.lit(1), *content))
        return rows.groupBy(bucket.alias("bucket")).agg(
            *(F.sum(h.cast("decimal(20,0)")).alias(f"sum{i}") for i, h in enumerate(hashes)), F.count("*").alias("n"))

    signed = sums(old).withColumn("side", F.lit(1)).union(sums(new).withColumn("side", F.lit(-1)))
    differing = signed.groupBy("bucket").agg(*(F.sum(F.col(c) * F.col("side")).alias(c) for c in ("sum0", "sum1", "n"))).where(
        "sum0 <> 0 or sum1 <> 0 or n <> 0").select("bucket")

    def counted(rows: DataFrame, side: str) -> DataFrame:
        return rows.withColumn("bucket", bucket).join(differing, "bucket", "left_semi").groupBy(*old.columns).agg(
            F.count("*").alias("n")).select(*old.columns, *(F.when(F.lit(c == side), F.col("n")).otherwise(0).alias(c)
                                                            for c in ("old_rows", "new_rows")))

    both = counted(old, "old_rows").unionByName(counted(new, "new_rows"))
    totals = [F.sum(c).alias(c) for c in ("old_rows", "new_rows")]
    by_row = both.groupBy(*old.columns).agg(*totals)
    by_key = by_row.groupBy(key).agg(*totals, F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("differs"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return by_key.where("differs").select(key, change.alias("change"), "old_rows", "new_rows")
