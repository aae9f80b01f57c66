"""Visits: a device's launches and actions cut where it pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.sources import read_table


def device_visits(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each device's visits with their length and what happened in them.

    A message more than ``gap_ms`` after the device's one before starts a new visit.
    Messages of one ``gap_ms`` slot always share a visit, so they are counted per slot
    before the shuffle and only slots are put in order: a busy device is a few
    dozen rows a day.
    """
    def messages(feed: str, evid, launch: int) -> DataFrame:
        # replays are whole copies of a message
        return (read_table(spark, data_dir, feed).where(F.col("mid").isNotNull())
                .select("msg_id", "mid", "uid", "ts", evid.alias("evid")).distinct()
                .withColumn("launch", F.lit(launch)))

    rows = messages("launch_feed", F.lit(None).cast("string"), 1).unionByName(
        messages("action_feed", F.col("evid"), 0))
    by_account = (rows.groupBy("mid", F.floor(F.col("ts") / gap_ms).alias("slot"), "uid")
                  .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                       F.sum("launch").alias("launches"), F.sum(1 - F.col("launch")).alias("actions"),
                       F.count_if(F.col("evid") == "clickItem").alias("item_clicks"),
                       F.count_if(F.col("evid") == "addCart").alias("cart_adds")))
    slots = by_account.groupBy("mid", "slot").agg(F.min("first").alias("first"),
                                                  F.max("last").alias("last"))
    order = Window.partitionBy("mid").orderBy("slot")
    starts = slots.withColumn("starts", F.coalesce(
        F.col("first") - F.lag("last").over(order) > gap_ms, F.lit(True)).cast("int"))
    numbered = starts.select("mid", "slot", F.sum("starts").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("visit"))
    return (by_account.join(numbered, ["mid", "slot"]).groupBy("mid", "visit")
            .agg(F.min("first").alias("start_ts"), F.max("last").alias("end_ts"),
                 F.sum("launches").alias("launches"), F.sum("actions").alias("actions"),
                 F.count_distinct("uid").alias("accounts"),
                 F.sum("item_clicks").alias("item_clicks"), F.sum("cart_adds").alias("cart_adds")))


DEVICE_VISITS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, mid, uid, ts, NULL AS evid, 1 AS launch FROM launch_feed
           UNION ALL SELECT DISTINCT msg_id, mid, uid, ts, evid, 0 FROM action_feed),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS gap FROM m WHERE mid IS NOT NULL),
v AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY mid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g)
SELECT mid, CAST(visit AS INTEGER) AS visit, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(sum(launch) AS BIGINT) AS launches, CAST(sum(1 - launch) AS BIGINT) AS actions,
       count(DISTINCT uid) AS accounts, count(*) FILTER (evid = 'clickItem') AS item_clicks,
       count(*) FILTER (evid = 'addCart') AS cart_adds
FROM v GROUP BY mid, visit
"""
