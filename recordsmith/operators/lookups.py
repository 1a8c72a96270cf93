"""Lookup tables built from id-to-name files, and joins against them.

A lookup keeps one row per id, so joining facts to it never multiplies rows.
Spark chooses between broadcasting the lookup and a shuffle by its size in
bytes; in a shuffle, adaptive execution splits a fact key that holds a large
share of the rows. Facts with a NULL key never match and are spread over all
partitions instead of piling into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions.parse import parse_integer

MISSING_POLICIES = ("error", "null", "drop")


class EmptyLookupError(ValueError):
    """Raised when a lookup that a job depends on has no rows."""


def last_line_wins(df: DataFrame, key: str, value: str, position: str = "line_no") -> DataFrame:
    """One row per key holding the value of the greatest position (the last file line)."""
    return df.groupBy(key).agg(F.max_by(value, position).alias(value))


def department_lookup(departments: DataFrame) -> DataFrame:
    """(dept_id, dept_name): ids compared as exact text, the last line for an id winning."""
    return last_line_wins(departments.select("dept_id", "dept_name", "line_no"), "dept_id", "dept_name")


def class_lookup(classes: DataFrame) -> DataFrame:
    """(class_id INT, class_name): non-integer ids skipped, `002` and `2` the same id, last line wins."""
    typed = (classes.select(parse_integer("class_id").alias("class_id"), "class_name", "line_no")
             .where(F.col("class_id").isNotNull()))
    return last_line_wins(typed, "class_id", "class_name")


def assignee_lookup(assignees: DataFrame) -> DataFrame:
    """(assignee BIGINT, assignee_name): integer ids, the greatest non-NULL name per id."""
    typed = (assignees.select(parse_integer("assignee", "bigint").alias("assignee"), "assignee_name")
             .where(F.col("assignee").isNotNull()))
    return typed.groupBy("assignee").agg(F.max("assignee_name").alias("assignee_name"))


def build_lookup(raw: DataFrame, key: str, name: str, int_keys: bool = False,
                 position: str = "line_no") -> DataFrame:
    """(key, name) from lookup-file rows carrying their file position, the last line for a key winning.

    With `int_keys`, keys that are not base-10 integers (a header, `D11`) are
    skipped and the rest are compared by value, so `002` and `2` are one key.
    """
    k = parse_integer(key, "bigint") if int_keys else F.col(key)
    rows = raw.select(k.alias(key), name, position).where(F.col(key).isNotNull())
    return last_line_wins(rows, key, name, position)


def load_lookup(spark: SparkSession, path: str, key: str = "key", name: str = "name", sep: str = ",",
                int_keys: bool = False) -> DataFrame:
    """Build a lookup straight from a delimited file; fails when no row remains."""
    from recordsmith.sources.tables import read_lookup_file
    return require_rows(build_lookup(read_lookup_file(spark, path, key, name, sep), key, name, int_keys),
                        f"{path}")


def require_rows(lookup: DataFrame, what: str) -> DataFrame:
    """Fail fast when a lookup is empty (a one-row probe, not a count).
    """
    if lookup.isEmpty():
        raise EmptyLookupError(f"{what} lookup has no rows")
    return lookup


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_key, lookup_key: str,
                on_missing: str = "null", what: str = "lookup", required: bool = False) -> DataFrame:
    """Join facts to a one-row-per-key lookup on `fact_key == lookup_key`.

    Every fact row is kept once with the lookup's other columns added.
    on_missing decides what happens to rows whose key is NULL or absent:
      "null"  keep them with NULL lookup columns;
      "drop"  remove them;
      "error" fail the job with an error naming one missing id; the check is
              a filter on the join output, so it runs in the same pass and
              no output is committed when it fires.
    An empty lookup fails when `required`. Rows with a NULL key carry a hash of
    themselves as a second join key, which sends them to all partitions if the
    join shuffles.
    """
    if on_missing not in MISSING_POLICIES:
        raise ValueError(f"on_missing must be one of {MISSING_POLICIES}")
    if required:
        require_rows(lookup, what)
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    side = lookup.withColumnRenamed(lookup_key, "_lookup_key").withColumn("_hit", F.lit(True))
    if on_missing == "drop":
        return facts.where(key.isNotNull()).join(side, key == F.col("_lookup_key")).drop("_lookup_key", "_hit")

    own = F.when(key.isNull(), F.xxhash64(*facts.columns)).otherwise(F.lit(0))
    side = side.withColumn("_lookup_spread", F.lit(0).cast("long"))
    joined = facts.withColumn("_spread", own).join(
        side, (key == F.col("_lookup_key")) & (F.col("_spread") == F.col("_lookup_spread")), "left")
    if on_missing == "error":
        shown = F.coalesce(key.cast("string"), F.lit("NULL"))
        guard = F.assert_true(F.col("_hit").isNotNull(),
                              F.concat(F.lit(f"{what}: no entry for id '"), shown, F.lit("'")))
        joined = joined.where(guard.isNull())
    return joined.drop("_lookup_key", "_hit", "_spread", "_lookup_spread")
