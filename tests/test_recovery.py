"""Errors matched with next purchases while both arrive, against a plain loop; one user has a third of all events."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from recordsmith.streaming.recovery import recoveries, start_recovery

START = datetime(2024, 1, 1)
SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"


@pytest.fixture(scope="module")
def events():
    draw = random.Random(8)
    found = [(i, START + timedelta(hours=draw.randrange(400)), draw.choice([1, 1, *range(2, 6)]), draw.choice(["error", "purchase", "view"]))
             for i in range(300)]
    found += found[:20] + [(900, None, 1, "error"), (901, START, None, "purchase"), (902, START, 7, "error"), (902, START, 7, "error"),
                           (903, START + timedelta(hours=24), 7, "purchase"), (904, START + timedelta(hours=500), 8, "error")]
    return sorted(found, key=lambda e: e[1] or START)


def expected(events):
    want = Counter()
    for event_id, ts, user, kind in events:
        if kind == "error" and ts and user:
            later = [(t, i) for i, t, u, k in events if k == "purchase" and u == user and t and ts < t <= ts + timedelta(days=1)]
            at, purchase = min(later, default=(None, None))
            want[(event_id, user, ts, purchase, at)] += 1
    return want


@pytest.mark.parametrize("ahead", ["error", "purchase"])
def test_restarts_change_nothing(spark, scratch, events, ahead):
    parts = [[e for e in events if e[3] == kind] for kind in ("error", "purchase")]
    for step in range(5):
        for rows, kind in zip(parts, ("error", "purchase")):
            i = step - (kind != ahead)
            part = rows[len(rows) * i // 4:len(rows) * (i + 1) // 4] if i >= 0 else []
            spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{scratch}/{kind}")
        start_recovery(spark, f"{scratch}/error", f"{scratch}/purchase", f"{scratch}/output", f"{scratch}/checkpoint").awaitTermination()
    assert Counter(tuple(r) for r in recoveries(spark, f"{scratch}/output").collect()) == expected(events)
    # Only what can still find a match is carried on.
    left = spark.read.parquet(f"{scratch}/output/batch_id=4").where("kind <> 'settled'").count()
    assert 0 < left < 40
