"""Alerts withdrawn by late clicks, and estimates of devices over ranges of days."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shopstream.operators.alerts import withdrawn_alerts
from shopstream.plans import behaviour

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _replay(rows: list[tuple]) -> dict[str, tuple]:
    """Judge every window at every moment, in order of time, and watch which alerts are stored."""
    at = {r: int((r[4] - START).total_seconds()) for r in rows}
    base = int(START.timestamp())
    windows = {(r[0], s) for r in rows for s in range(r[3] // 1000 // 5 * 5 - 295, r[3] // 1000 + 1, 5)}
    moments = sorted({*at.values(), *(s + 300 - base for _, s in windows)})
    first, last_seen = {}, {}
    for now in moments:
        stored = set()
        for mid, s in windows:
            held = [r for r in rows if r[0] == mid and s <= r[3] // 1000 < s + 300 and at[r] <= now]
            if (s + 300 - base <= now and len({r[1] for r in held if r[2] == "coupon"}) >= 3
                    and not any(r[2] == "clickItem" for r in held)):
                stored.add(f"{mid}_{(s + 300) // 60}")
        for a in stored:
            first.setdefault(a, now)
        for a in first:
            if a in stored:
                last_seen.pop(a, None)
            else:
                last_seen.setdefault(a, now)
    return {a: (first[a], last_seen[a]) for a in last_seen}


def test_retractions_equal_a_replay_moment_by_moment(spark):
    # made-up actions within ten minutes, some arriving late
    rng, found = random.Random(8), 0
    for _ in range(4):
        rows = []
        for _ in range(24):
            event = rng.randrange(600)
            evid = rng.choice(["coupon"] * 5 + ["clickItem", "addCart"])
            late = rng.choice([0, 1, 3, 200, 400, 900]) if evid != "clickItem" else rng.choice([2, 500, 900])
            rows.append((rng.choice(["m1", "m2"]), rng.choice(["a", "b", "c", "d", None]), evid,
                         int(START.timestamp() + event) * 1000, START + dt.timedelta(seconds=event + late)))
        rows = list(dict.fromkeys(rows))
        actions = spark.createDataFrame(rows * 2, "mid string, uid string, evid string, ts bigint, arrival_ts timestamp")
        got = {r["alert_id"]: (r["born"], r["died"]) for r in withdrawn_alerts(actions).select(
            "alert_id", (F.unix_seconds("stored_at") - int(START.timestamp())).alias("born"),
            (F.unix_seconds("withdrawn_at") - int(START.timestamp())).alias("died")).collect()}
        assert got == _replay(rows)
        found += len(got)
    assert found


def test_withdrawn_alerts_are_not_in_the_final_table(spark, sf_mid):
    from shopstream.operators.alerts import coupon_alerts
    from shopstream.sources import read_table

    gone = behaviour.alert_retractions(spark, sf_mid)
    assert gone.where("stored_at >= withdrawn_at").isEmpty()
    final = coupon_alerts(read_table(spark, sf_mid, "action_feed"))
    assert gone.join(final, "alert_id", "left_semi").isEmpty()
