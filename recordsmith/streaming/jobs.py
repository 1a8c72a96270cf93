"""Streaming jobs: each keeps a result current while landing rows arrive.

Every job takes a source folder, an output folder and a checkpoint folder.
Stopping a job and starting it again with the same checkpoint resumes after
the last committed micro-batch: no row is lost or counted twice. With
`available_now` the job processes everything present and stops, which is
also how the (spark, tables) query functions run them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordsmith.operators import patents as patent_ops
from recordsmith.operators import sensors as sensor_ops
from recordsmith.operators import stocks as stock_ops
from recordsmith.operators import text as text_ops
from recordsmith.operators import validate
from recordsmith.session import fresh_state_folder
from recordsmith.sources.tables import LANDING_SCHEMAS, table_path
from recordsmith.streaming.runtime import (COMPACT_EVERY, read_keyed_result, read_stream, start_append,
                                           start_keyed_aggregation)

SENSOR_TYPE = "temp"

# job name -> (keys, values) of its keyed result
RESULT_SHAPES = {
    "word_count": (["word"], ["count"]),
    "volume_by_symbol": (["symbol"], ["total_volume"]),
    "monthly_high": (["symbol", "month"], ["max_high"]),
    "patents_per_year": (["gyear"], ["patent_count"]),
}


def _landing(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, source, LANDING_SCHEMAS[table], max_files_per_trigger)


def word_count_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return text_ops.word_count(_landing(spark, source, "text_lines", max_files_per_trigger))


def volume_by_symbol_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # Header rows are dropped by value wherever they arrive; dates are never read.
    prices = validate.typed_prices(_landing(spark, source, "daily_prices", max_files_per_trigger))
    return stock_ops.volume_by_symbol(prices)


def monthly_high_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # No watermark: a late row updates its month however late it arrives, so
    # state is kept per symbol and month (bounded by symbols x months).
    prices = validate.typed_prices(_landing(spark, source, "daily_prices", max_files_per_trigger))
    return stock_ops.monthly_high(prices)


def patents_per_year_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    patents = validate.typed_patents(_landing(spark, source, "patents", max_files_per_trigger))
    return patent_ops.patents_per_year(patents)


def sensor_values_stream(spark: SparkSession, source: str, sensor_type: str = SENSOR_TYPE,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return sensor_ops.sensor_values(_landing(spark, source, "sensor_readings", max_files_per_trigger), sensor_type)


_STREAMS = {
    "word_count": word_count_stream,
    "volume_by_symbol": volume_by_symbol_stream,
    "monthly_high": monthly_high_stream,
    "patents_per_year": patents_per_year_stream,
}


def start(spark: SparkSession, job: str, source: str, output: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None,
          compact_every: int = COMPACT_EVERY, processing_time: str | None = None,
          sensor_type: str | None = None) -> StreamingQuery:
    """Start one of the streaming jobs: a keyed one from RESULT_SHAPES, or "sensor_values".

    With `available_now` the query processes what has landed and stops;
    otherwise it runs a micro-batch every `processing_time` until stopped.
    """
    if job == "sensor_values":
        rows = sensor_values_stream(spark, source, sensor_type or SENSOR_TYPE,
                                    max_files_per_trigger=max_files_per_trigger)
        return start_append(rows, output, checkpoint, available_now, processing_time)
    keys, values = RESULT_SHAPES[job]
    aggregated = _STREAMS[job](spark, source, max_files_per_trigger)
    return start_keyed_aggregation(aggregated, output, checkpoint, keys, values, available_now,
                                   processing_time=processing_time, compact_every=compact_every)


def result(spark: SparkSession, job: str, output: str) -> DataFrame:
    """The current result of a streaming job from its output folder."""
    if job == "sensor_values":
        return spark.read.parquet(output)
    keys, values = RESULT_SHAPES[job]
    return read_keyed_result(spark, output, keys, values)


# Conditions under which an append job has no output yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def run_available(spark: SparkSession, job: str, source: str, state: str,
                  max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process everything present under `source` and return the job's result.

    `state` holds the job's output and checkpoint; running again with the
    same `state` after new files land processes only the new files.
    """
    query = start(spark, job, source, f"{state}/output", f"{state}/checkpoint",
                  available_now=True, max_files_per_trigger=max_files_per_trigger, compact_every=compact_every)
    query.awaitTermination()
    try:
        return result(spark, job, f"{state}/output")
    except (FileNotFoundError, AnalysisException) as missing:
        if isinstance(missing, AnalysisException) and missing.getCondition() not in NOTHING_WRITTEN:
            raise
        # Nothing has landed yet: an empty result with the job's columns.
        if job == "sensor_values":
            schema = sensor_values_stream(spark, source).schema
        else:
            schema = _STREAMS[job](spark, source).schema
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- (spark, tables) queries

def streaming_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return run_available(spark, "word_count", table_path(tables, "text_lines"),
                         fresh_state_folder(spark, "streaming_word_count"))


def streaming_volume_by_symbol(spark: SparkSession, tables: str) -> DataFrame:
    return run_available(spark, "volume_by_symbol", table_path(tables, "daily_prices"),
                         fresh_state_folder(spark, "streaming_volume_by_symbol"))


def streaming_monthly_high(spark: SparkSession, tables: str) -> DataFrame:
    return run_available(spark, "monthly_high", table_path(tables, "daily_prices"),
                         fresh_state_folder(spark, "streaming_monthly_high"))


def streaming_patents_per_year(spark: SparkSession, tables: str) -> DataFrame:
    return run_available(spark, "patents_per_year", table_path(tables, "patents"),
                         fresh_state_folder(spark, "streaming_patents_per_year"))


def streaming_sensor_values(spark: SparkSession, tables: str) -> DataFrame:
    return run_available(spark, "sensor_values", table_path(tables, "sensor_readings"),
                         fresh_state_folder(spark, "streaming_sensor_values"))
