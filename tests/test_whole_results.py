"""Results stay whole and right when inputs are long, large or come again."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from shopstream.operators.graph import bipartite_components
from shopstream.plans.revenue import order_amount_forecast, orders
from shopstream.sources import read_table
from shopstream.sources.tables import SCHEMAS


def test_a_long_chain_is_one_ring(spark):
    # made-up claims: device i shares an account with device i + 1
    links = [(f"m{i:03}", f"u{i + k}") for i in range(300) for k in (0, 1)]
    rings = bipartite_components(spark.createDataFrame(links, "mid string, uid string"), "mid", "uid")
    assert {(r["mid"], r["ring_id"]) for r in rings.collect()} == {(m, "m000") for m, _ in links}


def test_three_equal_days_forecast_the_same_level(spark, scratch):
    # made-up orders: the same hour and amount on three days
    folder = f"{scratch}/orders-{uuid.uuid4().hex}"
    rows = [{"msg_id": i, "arrival_ts": dt.datetime(2024, 3, i), "id": str(i), "total_amount": "30.00",
             "create_time": f"2024-03-0{i} 07:15:00"} for i in (1, 2, 3)]
    names = SCHEMAS["order_feed"].fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["order_feed"]) \
        .write.parquet(f"{folder}/order_feed.parquet")
    got = {r["create_hour"]: r for r in order_amount_forecast(spark, folder).collect()}
    assert len(got) == 24
    assert got["07"]["forecast_amount"] == 30.0 and got["08"]["forecast_amount"] == 0.0
    assert got["07"]["forecast_date"] == dt.date(2024, 3, 4)


def test_report_reads_only_its_days(spark, sf_small):
    plan = orders(spark, sf_small, [], (F.lit("2024-03-05").cast("date"),) * 2)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(create_time,2024-03-05)" in text
    assert read_table(spark, sf_small, "order_feed").count() > 0
