"""Hand-built rows for the rules that are easy to get wrong.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions.columns import age_from_birthday, mask_phone, name_tokens
from shopstream.operators import alerts as alert_ops
from shopstream.operators import search as search_ops
from shopstream.operators.entities import accepted_orders, first_launch_per_day, latest_users, launch_rows
from shopstream.sources import SCHEMAS

BASE_MS = 1_709_251_200_000  # 2024-03-01 00:00:00 UTC, a minute boundary


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_mask_phone(spark):
    df = spark.createDataFrame([("10012345678",), ("13",), ("",), (None,)], "tel string")
    got = [r[0] for r in df.select(mask_phone("tel")).collect()]
    assert got == ["1001*******", "13*******", "*******", None]


def test_age_uses_365_day_years_and_zero_when_unusable(spark):
    df = spark.createDataFrame(
        [("2000-03-19",), ("2000-03-18",), ("1990-01-01",), ("1989-01-01",), ("0000-00-00",),
         (None,), ("2023-02-30",), ("1990/01/01",)], "b string")
    got = [r[0] for r in df.select(age_from_birthday("b", F.lit(dt.date(2020, 3, 13)))).collect()]
    assert got == [19, 20, 30, 31, 0, 0, 0, 0]


def test_tokens_split_han_characters_and_lowercase_runs(spark):
    df = spark.createDataFrame([("小米Play 4GB+64GB 路由器",)], "s string")
    assert df.select(name_tokens("s")).first()[0] == ["小", "米", "play", "4gb", "64gb",
                                                        "路", "由", "器"]


@pytest.mark.parametrize("keyword,hit", [("WIDGET red", True), ("wid", False),
                                         ("red bolt", False), ("", False), ("red red", True)])
def test_keyword_match_is_and_over_whole_tokens(spark, keyword, hit):
    df = spark.createDataFrame([("red widget",)], "sku_name string")
    assert df.where(search_ops.matches(keyword)).count() == (1 if hit else 0)


@pytest.mark.parametrize("n,total,share", [(23, 80, 28.8), (1, 16, 6.3), (0, 5, 0.0), (0, 0, 0.0)])
def test_share_rounds_half_up_to_one_decimal(spark, n, total, share):
    df = spark.createDataFrame([(n, total)], "n long, t long")
    assert df.select(search_ops.percent(F.col("n"), F.col("t"))).first()[0] == share


def _actions(spark, events):
    rows = [(i + 1, mid, uid, evid, "7", BASE_MS + sec * 1000)
            for i, (mid, uid, evid, sec) in enumerate(events)]
    return spark.createDataFrame(rows, "msg_id long, mid string, uid string, evid string, "
                                       "itemid string, ts long")


ALERT_CASES = [
    # device, events (uid, evid, second), alerting window ends (s), alert minutes
    ("a", [("1", "coupon", 0), ("2", "coupon", 10), (None, "addCart", 15), ("3", "coupon", 20)],
     list(range(25, 301, 5)), [0, 1, 2, 3, 4, 5]),
    ("b", [("1", "coupon", 0), ("1", "coupon", 10), ("2", "coupon", 20)], [], []),
    ("c", [("1", "coupon", 0), ("9", "clickItem", 5), ("2", "coupon", 10), ("3", "coupon", 20)],
     [], []),
    ("d", [("1", "coupon", 0), ("2", "coupon", 150), ("3", "coupon", 300)], [], []),
    ("e", [("9", "clickItem", 0), ("1", "coupon", 10), ("2", "coupon", 20), ("3", "coupon", 30)],
     [305, 310], [5]),
    ("f", [("1", "coupon", 0), ("2", "coupon", 1), (None, "coupon", 2), ("9", "clickItem", 30)],
     list(range(5, 31, 5)), [0]),
]


def test_alert_windows_and_throttling(spark):
    events = [(d, uid, evid, sec) for d, evs, _, _ in ALERT_CASES for uid, evid, sec in evs]
    acts = _actions(spark, events)
    acts = acts.unionByName(acts.where(F.col("msg_id") <= 3))   # replays change nothing
    windows = alert_ops.alert_windows(acts)
    ends = {}
    for r in windows.collect():
        ends.setdefault(r["mid"], []).append(
            (int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - BASE_MS)
            // 1000)
    alerts = alert_ops.throttle_alerts(windows).collect()
    minutes = {}
    for r in alerts:
        minutes.setdefault(r["mid"], []).append((r["ts"] - BASE_MS) // 60_000)
    for device, _, want_ends, want_minutes in ALERT_CASES:
        assert sorted(ends.get(device, [])) == want_ends, device
        assert sorted(minutes.get(device, [])) == want_minutes, device
    f = [r for r in windows.collect() if r["mid"] == "f"][0]
    assert f["uids"] == [None, "1", "2"] and f["accounts"] == 3


def test_order_acceptance_and_decoding(spark):
    fields = SCHEMAS["order_feed"].fieldNames()
    base = {c: None for c in fields}

    def order(msg_id, oid, create_time, amount, tel):
        r = dict(base, msg_id=msg_id, id=oid, create_time=create_time, total_amount=amount,
                 consignee_tel=tel, arrival_ts=dt.datetime(2024, 3, 1))
        return tuple(r[c] for c in fields)

    df = spark.createDataFrame([
        order(1, "1", "2020-03-13 09:05:00", "12.5", "10012345678"),
        order(2, "1", "2020-03-14 10:00:00", "99", "1"),          # a later message of order 1
        order(3, "2", "2020-03-13", "1", "13"),
        order(4, "3", "2020-03-13T09:05:00", "1", ""),
        order(5, "4", "2020-02-30 09:05:00", "n/a", None),
        order(6, "5", "2020-03-13 23:59:59", "", None),
    ], SCHEMAS["order_feed"])
    got = {r["id"]: r for r in accepted_orders(df).collect()}
    assert set(got) == {"1", "5"}
    assert got["1"]["create_date"] == dt.date(2020, 3, 13) and got["1"]["create_hour"] == "09"
    assert float(got["1"]["total_amount"]) == 12.5 and got["1"]["consignee_tel"] == "1001*******"
    assert got["5"]["total_amount"] is None


def test_pages_are_disjoint_and_cover_all_hits(spark):
    sales = spark.createDataFrame(
        [(f"d{i}", "red widget" + " x" * (i % 3), dt.date(2024, 3, 1)) for i in range(5)],
        "order_detail_id string, sku_name string, dt date")
    hits = search_ops.search(sales, F.lit(dt.date(2024, 3, 1)), "widget")
    sizes = []
    seen = []
    for page in (1, 2, 3, 4):
        first, last = (page - 1) * 2 + 1, page * 2
        ids = [r[0] for r in hits.where(F.col("position").between(first, last))
               .orderBy("position").select("order_detail_id").collect()]
        sizes.append(len(ids))
        seen += ids
    assert sizes == [2, 2, 1, 0]
    assert sorted(seen) == [f"d{i}" for i in range(5)]
    assert seen[:2] == ["d0", "d3"]                    # fewer tokens first, then id


def test_first_launch_per_day_takes_earliest_even_if_it_arrives_later(spark):
    def launch(msg_id, hh, mm, ss, day=1):
        ts = int(dt.datetime(2024, 3, day, hh, mm, ss, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (msg_id, dt.datetime(2024, 3, 2), "m1", "u", "app", "x", "ios", "c", "startup",
                "1", ts)

    feed = spark.createDataFrame([launch(1, 10, 0, 0), launch(2, 8, 20, 0),
                                  launch(3, 0, 0, 5, day=2), launch(2, 8, 20, 0)],
                                 SCHEMAS["launch_feed"])
    got = sorted((r["log_date"], r["log_hour"]) for r in
                 first_launch_per_day(launch_rows(feed)).collect())
    assert got == [(dt.date(2024, 3, 1), "08"), (dt.date(2024, 3, 2), "00")]


def test_latest_user_version_wins(spark):
    t = dt.datetime(2024, 2, 23)
    feed = spark.createDataFrame([(1, t, "7", "n", "1", "1990-01-01", "M"),
                                  (2, t + dt.timedelta(hours=1), "7", "n", "2", "1990-01-01", "M"),
                                  (3, t + dt.timedelta(hours=1), "8", "z", "3", "", None)],
                                 SCHEMAS["user_feed"])
    got = {r["id"]: r["user_level"] for r in latest_users(feed).collect()}
    assert got == {"7": "2", "8": "3"}


def test_report_page_matches_search_positions(spark):
    sales = spark.createDataFrame(
        [(f"d{i}", "red widget" + " x" * (i % 3), dt.date(2024, 3, 1), "M" if i % 2 else "F", 20 + i)
         for i in range(5)],
        "order_detail_id string, sku_name string, dt date, user_gender string, user_age int")
    day = F.lit(dt.date(2024, 3, 1))
    ordered = [r["order_detail_id"] for r in
               search_ops.search(sales, day, "widget").orderBy("position").collect()]
    for page, size in ((1, 2), (2, 2), (3, 2), (4, 2), (1, 10)):
        row = search_ops.report(search_ops.hits_of(sales, day, "widget"), page, size).first()
        assert row["page"] == ordered[(page - 1) * size: page * size]
        assert row["total"] == 5
