"""Sensor log records: (key STRUCT<sensor_type, ts, status>, value STRUCT<value1, value2>)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.parse import AMOUNT_PATTERN
from recordsmith.functions.text import unicode_lower
from recordsmith.operators.timeline import with_previous

FLAT_COLUMNS = ["sensor_type", "ts", "status", "value1", "value2"]


def sensor_values(sensors: DataFrame, sensor_type: str) -> DataFrame:
    """(value1, value2) of every record of one type, type compared ignoring case, not trimmed.

    A filter and a projection of two nested fields: no shuffle, and the scan
    reads only key.sensor_type and the value struct.
    """
    return (sensors.where(unicode_lower(F.col("key.sensor_type")) == unicode_lower(F.lit(sensor_type)))
            .select("value.value1", "value.value2"))


def flatten(sensors: DataFrame) -> DataFrame:
    return sensors.select("key.sensor_type", "key.ts", "key.status", "value.value1", "value.value2")


def sorted_records(sensors: DataFrame) -> DataFrame:
    """All records flattened, in one global order of their fields compared as text (NULL first).

    A range-partitioned sort: sampled boundaries split the key space across
    tasks. Every output column is a sort key, so records with equal keys are
    identical; a row id appended as the last key lets range boundaries fall
    between such copies, so even a record repeated across a third of the
    table is spread over many tasks instead of one.
    """
    keyed = flatten(sensors).withColumn("_copy", F.monotonically_increasing_id())
    ordered = keyed.orderBy(*[F.col(c).asc_nulls_first() for c in FLAT_COLUMNS], F.col("_copy"))
    return ordered.drop("_copy")


def key_counts(sensors: DataFrame) -> DataFrame:
    """Records per exact (sensor_type, status) pair; NULL status is its own group."""
    return (sensors.groupBy(F.col("key.sensor_type").alias("sensor_type"), F.col("key.status").alias("status"))
            .agg(F.count(F.lit(1)).alias("records")))


def readings(sensors: DataFrame) -> DataFrame:
    """(sensor_type, ts, status, value1, value2) of records with a type and a time; others are dropped.

    Types are lower-cased but not trimmed. `ts` is seconds since 1970; text of
    anything but digits, or beyond 64 bits, is no time. The rest is the original text.
    """
    ts = F.when(F.col("key.ts").rlike(r"^[0-9]+\z"), F.col("key.ts").try_cast("bigint"))
    return sensors.select(unicode_lower("key.sensor_type").alias("sensor_type"), ts.alias("ts"), "key.status",
                          "value.value1", "value.value2").where("sensor_type is not null and ts is not null")


def is_fault():
    return F.coalesce(unicode_lower("status") == "fault", F.lit(False))


def hourly(found: DataFrame, *more: str) -> DataFrame:
    """Readings, faults and value statistics per sensor type and hour (and the columns `more`).

    Values that aren't plain decimal numbers are left out of the statistics, but
    their records still count as readings.
    """
    def number(name: str):
        return F.when(F.col(name).rlike(AMOUNT_PATTERN), F.col(name).try_cast("double"))

    hour = (F.col("ts") - F.col("ts") % 3600).alias("hour_start")
    return found.groupBy("sensor_type", hour, *more).agg(
        F.count("*").alias("readings"), F.count_if(is_fault()).alias("faults"), F.avg(number("value1")).alias("mean_value1"),
        F.min(number("value1")).alias("min_value1"), F.max(number("value1")).alias("max_value1"),
        F.avg(number("value2")).alias("mean_value2"))


def fault_context(found: DataFrame) -> DataFrame:
    """Every fault with the latest earlier reading of the same type.

    Of readings at the same time, the one with the greatest value1, then value2,
    then status counts. A type's first readings have none before them.
    """
    before = with_previous(found, "sensor_type", "ts", F.struct("value1", "value2", "status"))
    return found.where(is_fault()).join(before, ["sensor_type", "ts"]).select(
        "sensor_type", F.col("ts").alias("fault_ts"), "value1", "value2", F.col("previous.at").alias("previous_ts"),
        F.col("previous.record.status").alias("previous_status"), F.col("previous.record.value1").alias("previous_value1"),
        F.col("previous.record.value2").alias("previous_value2"))
