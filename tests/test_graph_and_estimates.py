"""Iterative graph jobs against brute force; estimates against exact counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.operators.graph import bipartite_components, pagerank
from shopstream.plans.revenue import approx_order_amount_quantiles, order_amount_forecast, orders
from shopstream.sources import read_table


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        sink = r[out == 0].sum()
        flow = m[:, out > 0] @ (r[out > 0] / out[out > 0])
        r = (1 - damping) / n + damping * (flow + sink / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark):
    # made-up page moves with a dangling page ("z") and a self-loop
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 1.0),
             ("c", "z", 1.0), ("b", "b", 2.0), ("e", "d", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _dense_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8, k


def test_rings_match_union_find(spark):
    # made-up device-account links: two rings and a lone pair
    links = [("m1", "u1"), ("m2", "u1"), ("m2", "u2"), ("m3", "u2"), ("m4", "u3"), ("m5", "u3"),
             ("m9", "u9"), ("m3", "u4"), ("m6", "u4")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for m, u in links:
        parent[find(("m", m))] = find(("u", u))
    groups = {}
    for m, _ in links:
        groups.setdefault(find(("m", m)), set()).add(m)
    want = {m: min(g) for g in groups.values() for m in g}
    df = spark.createDataFrame(links, "mid string, uid string")
    got = {r["mid"]: r["ring_id"] for r in bipartite_components(df, "mid", "uid").collect()}
    assert got == want


def test_amount_quantiles_are_amounts_within_rank_error(spark, sf_mid):
    q = {r["create_date"]: r for r in approx_order_amount_quantiles(spark, sf_mid).collect()}
    amounts = {}
    for r in orders(spark, sf_mid).where(F.col("total_amount").isNotNull()).collect():
        amounts.setdefault(r["create_date"], []).append(float(r["total_amount"]))
    assert set(q) == set(amounts)
    for d, vals in amounts.items():
        vals = sorted(vals)
        n = len(vals)
        assert q[d]["n_amounts"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[d][col]
            assert v in vals
            below = sum(1 for x in vals if x <= v)
            assert (p - 0.01) * n <= below <= (p + 0.01) * n + 1


def test_forecast_beats_zero_on_the_held_out_day(spark, sf_mid, scratch):
    """Forecast the last day from the days before it and compare with what happened."""
    import os

    o = read_table(spark, sf_mid, "order_feed")
    last = orders(spark, sf_mid).select(F.max("create_date")).first()[0]
    held_dir = os.path.join(scratch, "held-out")
    o.where(F.substring("create_time", 1, 10) < F.lit(str(last))) \
        .write.mode("errorifexists").parquet(os.path.join(held_dir, "order_feed.parquet"))
    fc = {r["create_hour"]: r["forecast_amount"]
          for r in order_amount_forecast(spark, held_dir).collect()}
    assert len(fc) == 24
    actual = {r["create_hour"]: float(r["a"]) for r in orders(spark, sf_mid)
              .where(F.col("create_date") == last).groupBy("create_hour")
              .agg(F.sum("total_amount").alias("a")).collect()}
    err = sum(abs(fc[h] - actual.get(h, 0.0)) for h in fc)
    zero_err = sum(abs(v) for v in actual.values())
    assert err < zero_err


def test_forecast_beats_each_hours_mean(spark, data_root):
    """Squared error over the last seven days, each forecast from the days before it."""
    import datetime as dt
    import os

    folder = os.path.join(data_root, "sf0.1")
    amounts = {(r["create_date"], int(r["create_hour"])): float(r["a"] or 0) for r in orders(spark, folder)
               .groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("a")).collect()}
    first, last = min(d for d, _ in amounts), max(d for d, _ in amounts)
    ours = plain = 0.0
    for back in range(7):
        day = last - dt.timedelta(days=back)
        for r in order_amount_forecast(spark, folder, before=str(day)).collect():
            hour, past = int(r["create_hour"]), (day - first).days
            assert r["forecast_date"] == day and r["history_days"] == past
            actual = amounts.get((day, hour), 0.0)
            mean = sum(amounts.get((first + dt.timedelta(days=i), hour), 0.0) for i in range(past)) / past
            ours += (r["forecast_amount"] - actual) ** 2
            plain += (mean - actual) ** 2
    assert ours < plain
