"""Errors matched with the same user's next purchase while both arrive as streams, each in order of time.

Each micro-batch writes one table with three kinds of rows: errors that are settled,
errors that still wait for a purchase, and purchases that an error to come may need. The
next batch takes over the last two kinds. An error is settled when purchases later than
its match, or than its time limit, have come; a purchase goes when a later error has.
A batch that is run again writes the same rows a second time, of which one copy is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordsmith.operators.timeline import followed
from recordsmith.plans.events import as_time, timed
from recordsmith.streaming.runtime import committed_attempts, read_stream

DAY = 86_400_000_000  # microseconds
_ROWS = "event_id long, user_id long, at long, purchase struct<at: long, record: long>, kind string"


def _carried(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """What the batch before this one has left over."""
    before = committed_attempts(spark, output, after=batch_id - 2).get(batch_id - 1)
    return spark.read.schema(_ROWS).parquet(before).where("kind <> 'settled'") if before else spark.createDataFrame([], _ROWS)


def _reached(rows: DataFrame) -> Column:
    return F.coalesce(rows.agg(F.max("at")).scalar(), F.lit(-(1 << 62)))


def matched(errors: DataFrame, purchases: DataFrame, within: int = DAY) -> DataFrame:
    """Errors, settled or waiting, and the purchases still needed, in one table with a `kind`.

    An error keeps the purchase that it already has if that is the earlier one.
    """
    found = followed(errors, purchases, "user_id", "at", "event_id", within)
    best = F.least("purchase", "next")
    settled = _reached(purchases) > F.coalesce(best["at"], F.col("at") + within)
    return found.select("event_id", "user_id", "at", best.alias("purchase"), F.when(settled, "settled").otherwise("error").alias("kind")).unionByName(
        purchases.where(F.col("at") > _reached(errors)))


def start_recovery(spark: SparkSession, errors: str, purchases: str, output: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Match the errors among the events under `errors` with the purchases under `purchases`.

    Both may be the same folder. The same checkpoint and output go on where they stopped.
    """
    def side(source: str, kind: str) -> DataFrame:
        events = timed(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)).where(F.col("event_type") == kind)
        return events.select("event_id", "user_id", "at", F.lit(kind).alias("kind"))

    def match(batch: DataFrame, batch_id: int) -> None:
        rows = _carried(batch.sparkSession, output, batch_id).unionByName(batch, allowMissingColumns=True).persist()
        found = matched(rows.where("kind = 'error'"), rows.where("kind = 'purchase'"))
        found.write.partitionBy("kind").parquet(f"{output}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")
        rows.unpersist()

    both = side(errors, "error").unionByName(side(purchases, "purchase"))
    writer = both.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def recoveries(spark: SparkSession, output: str) -> DataFrame:
    """(event_id, user_id, error_ts, purchase_id, purchase_ts) of all errors so far, those still waiting included."""
    batches = committed_attempts(spark, output)
    rows = spark.createDataFrame([], _ROWS)
    if batches:
        last = max(batches)
        every = spark.read.schema(f"{_ROWS}, batch_id long").option("basePath", output).parquet(*batches.values())
        rows = every.where((F.col("kind") == "settled") | ((F.col("kind") == "error") & (F.col("batch_id") == last)))
    return rows.select("event_id", "user_id", as_time("at").alias("error_ts"), F.col("purchase.record").alias("purchase_id"),
                       as_time("purchase.at").alias("purchase_ts"))
