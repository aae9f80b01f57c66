"""Account erasure leaves no trace and no total changed; return forecasts beat the plain share."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shopstream.plans import privacy
from shopstream.plans.forecasts import device_return_forecast, return_scores
from shopstream.sources import SCHEMAS, read_table, table_path

DAY = 86_400_000


def _written(target: str) -> str:
    [folder] = glob.glob(f"{target}/run-*")
    return folder


def test_erasure_of_unusual_rows(spark, scratch):
    # made-up rows: buyers, posts and change-log images written for this test
    source, target = (os.path.join(scratch, f"{n}-{uuid.uuid4().hex}") for n in ("feeds", "erased"))
    now = dt.datetime(2024, 3, 1)
    bodies = ['{"uid": "7", "mid": "a", "n": 1.50}', ' {"uid":7,"x":{"uid":"7"}} ', '{"\\u0075id":"7","b":[1,2]}',
              '{"uid":"77"}', '{"x":{"uid":"7"}}', '{"uid":"7"', '{"uid":null}']
    order = {"id": "1", "user_id": "7", "consignee": "Li", "consignee_tel": "1", "delivery_address": "x",
             "order_comment": "y", "total_amount": "5"}

    def image(**cells):
        return [{"name": k, "value": v} for k, v in cells.items()]

    entry = {"log_file": "f", "log_pos": 1, "execute_ts": now, "db_name": "shop", "entry_type": "ROWDATA",
             "event_type": "INSERT"}
    rows = {
        "log_lines": [{"line_id": i, "recv_ts": now, "collector": "c", "body": b} for i, b in enumerate(bodies)],
        "order_feed": [{"msg_id": i, "arrival_ts": now, **order, **more} for i, more in
                       enumerate([{}, {}, {"user_id": None}, {"user_id": " 7"}])],
        "user_feed": [{"msg_id": 1, "arrival_ts": now, "id": "7"}, {"msg_id": 1, "arrival_ts": now, "id": "7"},
                      {"msg_id": 2, "arrival_ts": now, "id": "8"}],
        "binlog_entries": [
            {"entry_id": 1, "table_name": "order_info", **entry, "row_images": [image(**order), image(user_id="8", consignee="Wu")]},
            {"entry_id": 2, "table_name": "user_info", **entry, "row_images": [image(id="7"), image(id="8")]},
            {"entry_id": 3, "table_name": "order_info", **entry, "row_images": [image(id="7", user_id="8")]},
            {"entry_id": 4, "table_name": "order_info", **entry, "row_images": None}],
        "launch_feed": [{"msg_id": 1, "arrival_ts": now, "mid": "m", "uid": "7", "ts": 1}], "action_feed": []}
    for name, values in rows.items():
        full = [{f: v.get(f) for f in SCHEMAS[name].fieldNames()} for v in values]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(table_path(source, name))
    log = privacy.account_erasure(spark, source, ["7"], target)
    assert sorted((r["table_name"], r["row_key"]) for r in log.collect()) == [
        ("binlog_entries", 1), ("binlog_entries", 2), ("launch_feed", 1), ("log_lines", 0), ("log_lines", 1),
        ("log_lines", 2), ("order_feed", 0), ("order_feed", 1), ("user_feed", 1)]

    def after(name, *columns):
        key = privacy.ROW_KEYS[name]
        return [tuple(r) for r in read_table(spark, _written(target), name).orderBy(key).select(*columns).collect()]

    texts = [b for b, in after("log_lines", "body")]
    assert texts[0] == '{"uid":null, "mid": "a", "n": 1.50}' and texts[3:] == bodies[3:]
    assert json.loads(texts[1]) == {"x": {"uid": "7"}} and json.loads(texts[2]) == {"b": [1, 2]}
    assert after("order_feed", "user_id", "consignee", "total_amount") == [
        (None, None, "5"), (None, None, "5"), (None, "Li", "5"), (" 7", "Li", "5")]
    assert after("user_feed", "id") == [("8",)]
    images = [[{c["name"]: c["value"] for c in i} for i in row or []] for row, in after("binlog_entries", "row_images")]
    assert images == [[{**order, "user_id": "", **dict.fromkeys(privacy.BUYER_FIELDS, "")},
                       {"user_id": "8", "consignee": "Wu"}], [{"id": "8"}], [{"id": "7", "user_id": "8"}], []]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_forecast_on_the_last_days(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    feed = read_table(spark, folder, "launch_feed").where("mid IS NOT NULL")
    last = feed.agg(F.max("ts")).first()[0] // DAY
    for day in (last, last - 1):
        date = str(dt.date(1970, 1, 1) + dt.timedelta(days=day))
        active = {r["mid"] for r in feed.where((F.col("ts") >= day * DAY) & (F.col("ts") < (day + 1) * DAY))
                  .select("mid").distinct().collect()}
        scores = {r["mid"]: r["score"] for r in device_return_forecast(spark, folder, date).collect()}
        assert set(scores) == {r["mid"] for r in feed.where(F.col("ts") < day * DAY).select("mid").distinct().collect()}
        assert all(0 <= s <= 1 for s in scores.values())
        p = sum(m in active for m in scores) / len(scores)
        error = sum((s - (m in active)) ** 2 for m, s in scores.items()) / len(scores)
        assert error <= 0.9 * p * (1 - p)


def test_return_forecast_ignores_replays_and_later_launches(spark):
    rows = [(m, d * DAY + 5) for m, days in {"a": (0, 1, 2, 3), "b": (0, 3), "c": (2,), "d": (1, 2)}.items() for d in days]
    schema = "mid string, ts bigint"

    def scores(rows, day=None):
        return dict(map(tuple, return_scores(spark.createDataFrame(rows, schema), day).collect()))

    plain = scores(rows)
    assert plain["a"] > plain["b"] > plain["c"] >= 0 and plain["b"] == plain["d"]
    later = rows * 2 + [("a", 4 * DAY), ("new", 9 * DAY), (None, 1)]
    assert scores(later, "1970-01-05") == pytest.approx(plain)
    assert scores([("a", 1), ("b", 2)]) == pytest.approx({"a": 2 / 3, "b": 2 / 3})
    assert scores([]) == {}
