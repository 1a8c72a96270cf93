"""User sessions kept current while events arrive in any order.

Each micro-batch adds the sessions of its own events. Reading joins those that
overlap or are close enough, so a late event extends a session or connects two, and
no earlier state of a session remains. Every so many batches the sessions so far are
written once more, and readers start from there. A batch that is run again writes the
same rows a second time, of which one copy is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordsmith.operators.timeline import merged_sessions, sessions
from recordsmith.plans.events import as_time, timed
from recordsmith.session import fresh_state_folder
from recordsmith.sources.tables import table_path
from recordsmith.streaming.runtime import COMPACT_EVERY, committed_attempts, read_stream

_PARTS = "user_id long, first long, last long, event_count long, purchase_count long"
_COUNTS = ["event_count", "purchase_count"]


def _parts(spark: SparkSession, output: str, through: int | None = None) -> DataFrame:
    """Merged sessions as stored, up to a batch if `through` is given."""
    snapshots = committed_attempts(spark, f"{output}/snapshots")
    latest = max(snapshots, default=-1)
    updates = committed_attempts(spark, f"{output}/updates", after=latest)
    folders = [path for number, path in updates.items() if through is None or number <= through]
    if snapshots:
        folders.append(snapshots[latest])
    if not folders:
        return spark.createDataFrame([], _PARTS)
    return merged_sessions(spark.read.schema(_PARTS).parquet(*folders), "user_id", _COUNTS)


def start_sessions(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None,
                   compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Add the events under `source` to the sessions kept in `output`; the same checkpoint goes on where it stopped."""
    def add(batch: DataFrame, batch_id: int) -> None:
        purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("int")
        found = sessions(timed(batch), "user_id", "at", {"event_count": F.lit(1), "purchase_count": purchase})
        attempt = f"attempt=a{uuid.uuid4().hex}"
        found.write.parquet(f"{output}/updates/batch_id={batch_id}/{attempt}")
        if (batch_id + 1) % compact_every == 0:
            _parts(batch.sparkSession, output, batch_id).write.parquet(f"{output}/snapshots/through={batch_id}/{attempt}")

    events = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """(user_id, session_start, session_end, event_count, purchase_count) of all sessions so far."""
    return _parts(spark, output).select("user_id", as_time("first").alias("session_start"), as_time("last").alias("session_end"), *_COUNTS)


def streaming_user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of all events, read as a stream: runs of a user's events without a pause of more than 30 minutes."""
    state = fresh_state_folder(spark, "streaming_user_sessions")
    start_sessions(spark, table_path(tables, "events"), f"{state}/output", f"{state}/checkpoint").awaitTermination()
    return current_sessions(spark, f"{state}/output")
