"""Sliding-window alerts equal a brute-force count over every window, on random events.

The events are made up for the test: a few devices, accounts (some
missing), coupon claims, clicks and other actions within a short span.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.operators import alerts as alert_ops

BASE_MS = 1_709_251_200_000
EVENT = st.tuples(st.sampled_from(["m1", "m2"]),
                  st.sampled_from(["u1", "u2", "u3", "u4", None]),
                  st.sampled_from(["coupon", "coupon", "coupon", "clickItem", "addCart", None]),
                  st.integers(min_value=0, max_value=900))


def _brute_force(events):
    windows = {}
    for mid, _, _, sec in events:
        pane = (BASE_MS + sec * 1000) // 5000
        for start in range(pane - 59, pane + 1):
            windows.setdefault((mid, start), None)
    out = set()
    for (mid, start) in windows:
        lo, hi = start * 5000, start * 5000 + 300_000
        inside = [e for e in events if e[0] == mid and lo <= BASE_MS + e[3] * 1000 < hi]
        accounts = {e[1] for e in inside if e[2] == "coupon"}
        if len(accounts) >= 3 and not any(e[2] == "clickItem" for e in inside):
            out.add((mid, start * 5000, len(accounts)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=40))
def test_alert_windows_equal_brute_force(spark, events):
    rows = [(i + 1, mid, uid, evid, "7", BASE_MS + sec * 1000)
            for i, (mid, uid, evid, sec) in enumerate(events)]
    df = spark.createDataFrame(rows, "msg_id long, mid string, uid string, evid string, "
                                     "itemid string, ts long")
    got = {(r["mid"],
            int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
            r["accounts"]) for r in alert_ops.alert_windows(df).collect()}
    assert got == _brute_force(events)
