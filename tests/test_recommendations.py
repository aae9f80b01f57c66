"""Recommendations: complete lists, and hits on the last day against the most popular items."""

from __future__ import annotations

from collections import Counter

from shopstream.plans.recommend import item_recommendations, recommend
from shopstream.sources import read_table

DAY = 86_400_000


def test_hits_on_the_last_day(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.1")
    rows = [(r["mid"], r["itemid"], r["ts"]) for r in read_table(spark, folder, "action_feed")
            .where("mid IS NOT NULL AND itemid IS NOT NULL").select("mid", "itemid", "ts").collect()]
    start = max(ts for *_, ts in rows) // DAY * DAY
    before, after = {}, {}
    for mid, item, ts in rows:
        (before if ts < start else after).setdefault(mid, set()).add(item)
    popular = [i for i, _ in sorted(Counter(i for s in before.values() for i in s).items(), key=lambda x: (-x[1], x[0]))]
    baseline = 0
    for mid, seen in before.items():
        fresh = (i for i in popular if i not in seen)
        baseline += len({i for _, i in zip(range(10), fresh)} & after.get(mid, set()))
    got: dict[str, list] = {}
    for r in item_recommendations(spark, folder, until_ms=start).orderBy("mid", "rank").collect():
        got.setdefault(r["mid"], []).append((r["rank"], r["itemid"], r["score"]))
    assert set(got) == set(before)
    for mid, listed in got.items():
        assert [rank for rank, *_ in listed] == list(range(1, min(10, len(popular) - len(before[mid])) + 1))
        assert not {i for _, i, _ in listed} & before[mid]
        assert all(a[2] >= b[2] for a, b in zip(listed, listed[1:]))
    hits = sum(len({i for _, i, _ in listed} & after.get(mid, set())) for mid, listed in got.items())
    print("hits", hits, "baseline", baseline)
    assert 2 * hits >= baseline


def test_few_items_and_null_rows(spark):
    rows = [("a", "1", 1), ("a", "1", 2), ("b", "1", 1), ("b", "2", 2), ("c", "3", 1), (None, "4", 1), ("d", None, 1)]
    got = recommend(spark.createDataFrame(rows, "mid string, itemid string, ts bigint")).collect()
    listed = {}
    for r in got:
        listed.setdefault(r["mid"], set()).add(r["itemid"])
    assert listed == {"a": {"2", "3"}, "b": {"3"}, "c": {"1", "2"}}
    assert recommend(spark.createDataFrame([], "mid string, itemid string, ts bigint")).isEmpty()
