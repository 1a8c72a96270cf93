"""Hourly sensor summary as a stream: each hour is written once, after it has closed.

An hour closes when a reading comes that is an hour or more past its end. Spark then
writes its row, drops its state and ignores what still comes for it. When the stream
ends, `finish` sends a mark from the far future, which closes all hours but its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordsmith.operators import sensors
from recordsmith.sources.tables import LANDING_SCHEMAS
from recordsmith.streaming.runtime import read_stream, start_append

DELAY = "1 hour"
LAST_TIME = 9_000_000_000_000  # seconds; later readings count as this late, because Spark's times end soon after
END = LAST_TIME + 100_000_000_000


def _mark(spark: SparkSession, state: str, times: list[int]) -> DataFrame:
    marks = spark.createDataFrame([(t,) for t in times], "seconds long")
    marks.write.mode("append").parquet(f"{state}/marks")
    return marks


def start_hours(spark: SparkSession, source: str, output: str, state: str, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Append the summary of every hour of the sensor readings under `source` to `output` once the hour has closed.

    `state` keeps the progress; starting again with the same one goes on where it stopped.
    """
    marks = read_stream(spark, f"{state}/marks", _mark(spark, state, []).schema)
    found = sensors.readings(read_stream(spark, source, LANDING_SCHEMAS["sensor_readings"]))
    timed = found.withColumn("seconds", F.least("ts", F.lit(LAST_TIME))).unionByName(marks, allowMissingColumns=True)
    timed = timed.withColumn("time", F.timestamp_seconds("seconds")).withWatermark("time", DELAY)
    hours = sensors.hourly(timed, F.window("time", "1 hour")).drop("window")
    return start_append(hours, output, f"{state}/checkpoint", available_now, processing_time)


def finish(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Process what has landed and close all hours; nothing can be added to them afterwards."""
    start_hours(spark, source, output, state).awaitTermination()
    _mark(spark, state, [END])
    start_hours(spark, source, output, state).awaitTermination()


def late_readings(spark: SparkSession, source: str, output: str) -> int:
    """How many readings came after their hour had been written, once the stream is finished."""
    every = sensors.readings(spark.read.schema(LANDING_SCHEMAS["sensor_readings"]).parquet(source)).count()
    return every - (spark.read.parquet(output).agg(F.sum("readings")).first()[0] or 0)
