"""Queries over user events: what errors cost, and how users' visits go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import timeline
from recordsmith.operators.json_shape import json_shape
from recordsmith.sources.tables import read_table


def timed(events: DataFrame) -> DataFrame:
    """Events with a user and a time, the latter as microseconds in `at`."""
    return events.where("user_id is not null and ts is not null").withColumn("at", F.unix_micros(F.col("ts").cast("timestamp")))


def as_time(micros: str):
    """Microseconds as a time of the same type as those of the events."""
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def purchases_after_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases made within 30 minutes after an error of the same user, with the number of these errors and the last one."""
    events = timed(read_table(spark, tables, "events"))
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "value", "at")
    found = timeline.preceded(purchases, events.where("event_type = 'error'"), "user_id", "at")
    return found.select("event_id", "user_id", as_time("at").alias("purchase_ts"), "value",
                        F.col("causes").alias("error_count"), as_time("last_cause").alias("last_error_ts"))


def event_props_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Keys and value types found in the JSON properties of events, with the number of events that have them."""
    return json_shape(read_table(spark, tables, "events"), "props").withColumnRenamed("rows", "event_count")


# ---------------------------------------------------------------- SQL statements of the same results

PURCHASES_AFTER_ERRORS_SQL = """
SELECT p.event_id, p.user_id, p.ts AS purchase_ts, p.value, count(*) AS error_count, max(e.ts) AS last_error_ts
FROM (SELECT *, row_number() OVER () AS copy FROM events WHERE event_type = 'purchase') p
JOIN events e ON e.user_id = p.user_id AND e.event_type = 'error' AND e.ts < p.ts AND e.ts >= p.ts - INTERVAL 30 MINUTE
GROUP BY p.copy, p.event_id, p.user_id, p.ts, p.value
"""

USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, TRUE) AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY user_id, session
"""
