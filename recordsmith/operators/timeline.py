"""Questions about rows in order of time: what came before, what happened shortly before, what belongs together.

A busy key, such as a sensor type or user with a third of all rows, is never sorted
in one task. Its time is cut into slots that are worked on separately, and what one
slot has to know of those before it is brought along in a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
HALF_HOUR = 1_800_000_000  # microseconds


def with_previous(rows: DataFrame, key: str, at: str, record: Column, slot: int = DAY) -> DataFrame:
    """(key, at, previous): for every time at which a key has rows, its latest row at an earlier time.

    `previous` is struct<at, record>, null for a key's first time. Of several rows at
    one time the greatest `record` counts (nulls lowest). `at` is a whole number. Only
    one row per key and time is sorted, and each slot takes over the last row before it.
    """
    times = rows.groupBy(key, at).agg(F.max(record).alias("record")).select(
        key, at, F.floor(F.col(at) / slot).alias("_slot"), F.struct(F.col(at).alias("at"), "record").alias("_own"))
    last = times.groupBy(key, "_slot").agg(F.max_by("_own", at).alias("_last"))
    brought = last.select(key, "_slot", F.lag("_last").over(Window.partitionBy(key).orderBy("_slot")).alias("_brought"))
    within = F.lag("_own").over(Window.partitionBy(key, "_slot").orderBy(at))
    return times.join(brought, [key, "_slot"]).select(key, at, F.coalesce(within, "_brought").alias("previous"))


def preceded(rows: DataFrame, causes: DataFrame, key: str, at: str, within: int = HALF_HOUR) -> DataFrame:
    """Add `causes` and `last_cause` to the rows that have a cause at most `within` before them.

    A row's causes have the same key and an earlier time, `within` before at most; they
    are counted, repeated ones each time, and `last_cause` is the time of the latest. `at`
    is a whole number in both inputs. Rows and causes are never paired: a cause adds one
    to a running sum when it happens and takes it off when its time is over. It does so
    in its own slot and, from the beginning, in the next one, so slots stand alone.
    """
    slot = F.floor(F.col(at) / within)
    counted = causes.groupBy(key, at).agg(F.count("*").alias("_n"))
    own = F.struct(slot.alias("_slot"), F.col(at).alias("_time"), F.col("_n").alias("_change"), F.col(at).alias("_cause"))
    later = F.struct((slot + 1).alias("_slot"), F.col(at).alias("_time"), F.col("_n").alias("_change"), F.col(at).alias("_cause"))
    over = F.struct((slot + 1).alias("_slot"), (F.col(at) + within).alias("_time"), (-F.col("_n")).alias("_change"),
                    F.lit(None).cast("long").alias("_cause"))
    changes = counted.select(key, F.inline(F.array(own, later, over)))
    asked = rows.select(key, slot.alias("_slot"), F.col(at).alias("_time"), F.struct(*rows.columns).alias("_row"))
    before = Window.partitionBy(key, "_slot").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    found = changes.unionByName(asked, allowMissingColumns=True).select(
        "_row", F.sum("_change").over(before).alias("causes"), F.max("_cause").over(before).alias("last_cause"))
    return found.where("_row is not null and causes > 0").select("_row.*", "causes", "last_cause")


def followed(rows: DataFrame, events: DataFrame, key: str, at: str, record: str, within: int, slot: int = HALF_HOUR) -> DataFrame:
    """Add `next` to all rows: struct<at, record> of the key's first event after the row, `within` after it at most, or null.

    Of several events at one time the smallest `record` counts. `at` is a whole number in
    both inputs. Rows and events are never paired: a row looks at the later events of its
    own slot and at the first event of all later slots, which is brought along.
    """
    number = F.floor(F.col(at) / slot).alias("_slot")
    times = events.groupBy(key, at).agg(F.min(record).alias("record"))
    happened = times.select(key, number, F.col(at).alias("_time"), F.struct(F.col(at).alias("at"), "record").alias("_event"))
    asked = rows.select(key, number, F.col(at).alias("_time"), F.struct(*rows.columns).alias("_row"))
    firsts = (happened.select(key, "_slot", "_event").unionByName(asked.select(key, "_slot").distinct(), allowMissingColumns=True)
              .groupBy(key, "_slot").agg(F.min("_event").alias("_first")))
    later = Window.partitionBy(key).orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, -1)
    brought = firsts.select(key, "_slot", F.min("_first").over(later).alias("_event")).where("_event is not null")
    both = (happened.unionByName(brought.withColumn("_time", F.col("_event.at")))
            .unionByName(asked, allowMissingColumns=True).withColumn("_back", -F.col("_time")))
    after = Window.partitionBy(key, "_slot").orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    found = both.select("_row", F.min("_event").over(after).alias("next")).where("_row is not null")
    return found.select("_row.*", F.when(F.col("next.at") - F.col(f"_row.{at}") <= within, F.col("next")).alias("next"))


def sessions(events: DataFrame, key: str, at: str, counts: dict[str, Column], gap: int = HALF_HOUR) -> DataFrame:
    """(key, first, last, and `counts`) of each run of a key's rows in which none comes more than `gap` after the one before.

    `counts` are sums by name. `at` is a whole number. Rows in one slot of length `gap`
    belong together anyway and are summed first.
    """
    slots = events.groupBy(key, F.floor(F.col(at) / (gap + 1)).alias("_slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), *(F.sum(c).alias(name) for name, c in counts.items()))
    return merged_sessions(slots.drop("_slot"), key, list(counts), gap)


def merged_sessions(parts: DataFrame, key: str, counts: list[str], gap: int = HALF_HOUR) -> DataFrame:
    """Sessions from parts of them that overlap or are at most `gap` apart, such as the sessions of several batches."""
    in_order = Window.partitionBy(key).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + gap, F.lit(True))
    numbered = parts.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in counts)).drop("_session")
