"""Behaviour-log jobs over the event topic: coupon abuse, funnels, pages.

An action is one message of the event topic with a device id; its day is
the UTC date of ``ts``.  Action names (``evid``) compare exactly and
case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import ts_utc_date, ts_utc_minute_start, utc_date_of
from shopstream.operators import alerts as alert_ops
from shopstream.operators.entities import action_rows, actions, one_per_message
from shopstream.operators.ranking import top_k_per_group
from shopstream.session import fresh_dir, job_root
from shopstream.sources import read_table, table_path


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions(read_table(spark, data_dir, "action_feed"))


def _is(evid: str):
    return F.coalesce(F.col("evid") == F.lit(evid), F.lit(False))


# --- coupon abuse ---------------------------------------------------------

def alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five-minute window (sliding by 5 s) that alerts, before throttling."""
    rows = action_rows(read_table(spark, data_dir, "action_feed"))
    return alert_ops.alert_windows(rows)


_ACTIONS_SQL = """
WITH a AS (SELECT DISTINCT msg_id, mid, uid, evid, itemid, ts, pgid, npgid, type,
                  CAST(epoch_ms(ts) AS DATE) AS log_date
           FROM action_feed WHERE mid IS NOT NULL)
"""

ALERT_WINDOWS_SQL = _ACTIONS_SQL + """,
w AS (SELECT a.*, unnest(range(ts // 5000 * 5000 - 295000, ts // 5000 * 5000 + 1, 5000)) AS ws
      FROM a),
g AS (
  SELECT mid, ws,
         count(DISTINCT coalesce(uid, '<null>')) FILTER (WHERE evid = 'coupon') AS accounts,
         count(*) FILTER (WHERE evid = 'clickItem') AS clicks,
         list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon'), 'ASC', 'NULLS FIRST') AS u0,
         bool_or(evid = 'coupon' AND uid IS NULL) AS null_uid,
         list(DISTINCT itemid) FILTER (WHERE evid = 'coupon') AS i0,
         bool_or(evid = 'coupon' AND itemid IS NULL) AS null_item,
         list(evid ORDER BY ts, evid NULLS FIRST) AS events
  FROM w GROUP BY mid, ws)
SELECT mid, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 300000) * 1000) AS window_end,
       accounts,
       CASE WHEN null_uid THEN list_prepend(NULL, list_sort(list_filter(u0, lambda x: x IS NOT NULL)))
            ELSE list_sort(list_filter(u0, lambda x: x IS NOT NULL)) END AS uids,
       CASE WHEN null_item THEN list_prepend(NULL, list_sort(list_filter(i0, lambda x: x IS NOT NULL)))
            ELSE list_sort(list_filter(i0, lambda x: x IS NOT NULL)) END AS item_ids,
       events
FROM g WHERE accounts >= 3 AND clicks = 0
"""


def coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts the coupon-abuse load stores, computed in one batch pass."""
    return alert_ops.coupon_alerts(action_rows(read_table(spark, data_dir, "action_feed")))


def alert_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored coupon-abuse alerts that a later-arriving item click withdrew, with both moments."""
    feed = read_table(spark, data_dir, "action_feed").select("mid", "uid", "evid", "ts", "arrival_ts")
    return alert_ops.withdrawn_alerts(feed)


ALERT_RETRACTIONS_SQL = """
WITH w AS (SELECT mid, uid, evid, epoch_us(arrival_ts) AS seen, ts // 5000 - k AS s
           FROM action_feed, range(60) t(k) WHERE mid IS NOT NULL AND evid IN ('coupon', 'clickItem')),
u AS (SELECT mid, s, uid, min(seen) AS seen FROM w WHERE evid = 'coupon' GROUP BY ALL),
a AS (SELECT mid, s, seen FROM u QUALIFY row_number() OVER (PARTITION BY mid, s ORDER BY seen) = 3),
c AS (SELECT mid, s, min(seen) AS died FROM w WHERE evid = 'clickItem' GROUP BY ALL),
x AS (SELECT mid, (s + 60) // 12 AS minute, greatest(seen, (s + 60) * 5000000) AS born, died
      FROM a LEFT JOIN c USING (mid, s))
SELECT mid || '_' || minute AS alert_id, mid, make_timestamp(min(born)) AS stored_at,
       make_timestamp(max(died)) AS withdrawn_at
FROM x WHERE died IS NULL OR born < died GROUP BY mid, minute HAVING count(*) = count(died)
"""


def alert_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: stored alerts, distinct alerting devices, the device with most alerts."""
    alerts = coupon_alerts(spark, data_dir).withColumn("alert_date", ts_utc_date("ts"))
    per_device = alerts.groupBy("alert_date", "mid").agg(F.count(F.lit(1)).alias("n"))
    return (per_device.groupBy("alert_date")
            .agg(F.sum("n").alias("alerts"),
                 F.count(F.lit(1)).alias("devices"),
                 F.min_by("mid", F.struct(-F.col("n"), F.col("mid"))).alias("top_mid")))


def _throttled_sql(select: str) -> str:
    return ("WITH aw AS (" + ALERT_WINDOWS_SQL + "),\n"
            "al AS (SELECT mid || '_' || CAST(epoch_ms(window_end) // 60000 AS VARCHAR) AS alert_id,\n"
            "              arg_max(mid, window_end) AS mid, arg_max(uids, window_end) AS uids,\n"
            "              arg_max(item_ids, window_end) AS item_ids,\n"
            "              arg_max(events, window_end) AS events, max(epoch_ms(window_end)) AS ts\n"
            "       FROM aw GROUP BY 1)" + select)


COUPON_ALERT_LOAD_SQL = _throttled_sql("\nSELECT alert_id, mid, uids, item_ids, events, ts FROM al")

ALERT_SUMMARY_DAILY_SQL = _throttled_sql(""",
d AS (SELECT CAST(epoch_ms(ts) AS DATE) AS alert_date, mid, count(*) AS n FROM al GROUP BY ALL)
SELECT alert_date, sum(n) AS alerts, count(*) AS devices, arg_min(mid, (-n, mid)) AS top_mid
FROM d GROUP BY alert_date
""")


def alerted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item named in stored alerts: alerts listing it, devices, first and last alert."""
    alerts = coupon_alerts(spark, data_dir)
    per_item = alerts.select("mid", "ts", F.explode("item_ids").alias("itemid")) \
        .where(F.col("itemid").isNotNull())
    return (per_item.groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("mid").alias("devices"),
                 F.min("ts").alias("first_alert_ts"),
                 F.max("ts").alias("last_alert_ts")))


ALERTED_ITEMS_SQL = _throttled_sql("""
SELECT itemid, count(*) AS alerts, count(DISTINCT mid) AS devices,
       min(ts) AS first_alert_ts, max(ts) AS last_alert_ts
FROM (SELECT mid, ts, unnest(item_ids) AS itemid FROM al) WHERE itemid IS NOT NULL
GROUP BY itemid
""")


def coupon_account_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and device with coupon claims: claims, claiming accounts, actions, clicks."""
    a = _actions(spark, data_dir)
    coupon = _is("coupon")
    per = (a.groupBy("log_date", "mid")
           .agg(F.count_if(coupon).alias("coupon_claims"),
                F.size(F.collect_set(F.when(coupon, F.struct("uid")))).cast("bigint")
                .alias("coupon_accounts"),
                F.count(F.lit(1)).alias("actions"),
                F.count_if(_is("clickItem")).alias("clicks")))
    return per.where(F.col("coupon_claims") > 0)


COUPON_ACCOUNT_FANOUT_SQL = _ACTIONS_SQL + """
SELECT log_date, mid, count(*) FILTER (WHERE evid = 'coupon') AS coupon_claims,
       count(DISTINCT coalesce(uid, '<null>')) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
       count(*) AS actions, count(*) FILTER (WHERE evid = 'clickItem') AS clicks
FROM a GROUP BY log_date, mid HAVING count(*) FILTER (WHERE evid = 'coupon') > 0
"""


# --- funnels and pages ----------------------------------------------------

def item_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and item: clicks, cart adds, favourites, comments, coupons, other, devices."""
    a = _actions(spark, data_dir).where(F.col("itemid").isNotNull())
    named = {"clicks": "clickItem", "carts": "addCart", "favors": "addFavor",
             "comments": "addComment", "coupons": "coupon"}
    known = F.coalesce(F.col("evid").isin(list(named.values())), F.lit(False))
    return (a.groupBy("log_date", "itemid")
            .agg(*[F.count_if(_is(v)).alias(k) for k, v in named.items()],
                 F.count_if(~known).alias("other"),
                 F.count_distinct("mid").alias("devices")))


ITEM_ACTION_FUNNEL_SQL = _ACTIONS_SQL + """
SELECT log_date, itemid,
       count(*) FILTER (WHERE evid = 'clickItem') AS clicks,
       count(*) FILTER (WHERE evid = 'addCart') AS carts,
       count(*) FILTER (WHERE evid = 'addFavor') AS favors,
       count(*) FILTER (WHERE evid = 'addComment') AS comments,
       count(*) FILTER (WHERE evid = 'coupon') AS coupons,
       count(*) FILTER (WHERE evid IS NULL OR evid NOT IN
                        ('clickItem', 'addCart', 'addFavor', 'addComment', 'coupon')) AS other,
       count(DISTINCT mid) AS devices
FROM a WHERE itemid IS NOT NULL GROUP BY log_date, itemid
"""


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actions(spark, data_dir).where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from page to next page: count, devices and share of the page's moves."""
    per = (_moves(spark, data_dir).groupBy("pgid", "npgid")
           .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("mid").alias("devices")))
    out = F.sum("transitions").over(Window.partitionBy("pgid"))
    return per.withColumn("share", F.col("transitions") / out)


PAGE_TRANSITIONS_SQL = _ACTIONS_SQL + """
SELECT pgid, npgid, count(*) AS transitions, count(DISTINCT mid) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM a WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY pgid, npgid
"""


def page_rank(spark: SparkSession, data_dir: str, damping: float = 0.85,
              tolerance: float = 1e-9) -> DataFrame:
    """Stationary visit share of a random walk over page-to-next-page moves."""
    from shopstream.operators.graph import pagerank

    edges = (_moves(spark, data_dir).groupBy(F.col("pgid").alias("src"), F.col("npgid").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return pagerank(edges, damping, tolerance) \
        .select(F.col("node").alias("page_id"), "rank")


def account_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and accounts linked by coupon claims, grouped into connected rings."""
    from shopstream.operators.graph import bipartite_components

    claims = _actions(spark, data_dir).where(_is("coupon") & F.col("uid").isNotNull())
    links = claims.select("mid", "uid").distinct()
    rings = bipartite_components(links, "mid", "uid")          # mid, ring_id
    per_device = claims.groupBy("mid").agg(F.count(F.lit(1)).alias("claims"))
    ring_accounts = (links.join(rings.hint("merge"), "mid").select("ring_id", "uid").distinct()
                     .groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_accounts")))
    ring_sizes = (rings.join(per_device.hint("merge"), "mid").groupBy("ring_id")
                  .agg(F.count(F.lit(1)).alias("ring_devices"),
                       F.sum("claims").alias("coupon_claims")))
    return (rings.join(ring_sizes.hint("merge"), "ring_id").join(ring_accounts.hint("merge"), "ring_id")
            .select("mid", "ring_id", "ring_devices", "ring_accounts", "coupon_claims"))


def top_devices_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ten devices with the most actions, with coupon claims and share."""
    per = (_actions(spark, data_dir).groupBy("log_date", "mid")
           .agg(F.count(F.lit(1)).alias("actions"),
                F.count_if(_is("coupon")).alias("coupon_claims")))
    ranked = top_k_per_group(per, ["log_date"], [F.desc("actions"), F.asc("mid")], k)
    # day totals come from an aggregate (one row per day), not a window that
    # would hold every device of a day in one task
    days = per.groupBy("log_date").agg(F.sum("actions").alias("day_actions"))
    return (ranked.join(days, "log_date")
            .select("log_date", F.col("rank").cast("int"), "mid", "actions", "coupon_claims",
                    (F.col("actions") / F.col("day_actions")).alias("share")))


TOP_DEVICES_DAILY_SQL = _ACTIONS_SQL + """
, d AS (SELECT log_date, mid, count(*) AS actions,
               count(*) FILTER (WHERE evid = 'coupon') AS coupon_claims,
               count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
        FROM a GROUP BY log_date, mid)
SELECT log_date, rank, mid, actions, coupon_claims, share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY actions DESC, mid) AS INTEGER)
            AS rank FROM d) WHERE rank <= 10
"""


def approx_item_heavy_hitters(spark: SparkSession, data_dir: str,
                              min_share: float = 0.005) -> DataFrame:
    """Items drawing at least ``min_share`` of all item actions, with their counts.

    One aggregation pass with map-side combining gives exact counts, which
    are well inside any estimate tolerance; the total is a scalar subquery
    over the same scan.
    """
    rows = read_table(spark, data_dir, "action_feed").where(F.col("itemid").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") >= total * F.lit(min_share))
            .select("itemid", F.col("n").cast("double").alias("est_count")))


APPROX_ITEM_HEAVY_HITTERS_SQL = """
SELECT itemid, CAST(count(*) AS DOUBLE) AS est_count FROM action_feed
WHERE itemid IS NOT NULL GROUP BY itemid
HAVING count(*) >= 0.005 * (SELECT count(*) FROM action_feed WHERE itemid IS NOT NULL)
"""


# --- topic hygiene and streams ----------------------------------------------

def dedup_topic(feed: DataFrame) -> DataFrame:
    """Exactly-once view of a topic dump: one row per msg_id, columns unchanged."""
    return one_per_message(feed)


def topic_dedup(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Deduplicate the event topic and store it partitioned by UTC arrival date."""
    feed = read_table(spark, data_dir, "action_feed")
    cols = feed.columns
    target = target_dir or job_root(spark, "topic_dedup", table_path(data_dir, "action_feed"))
    out = fresh_dir(target)
    (dedup_topic(feed).withColumn("arrival_date", utc_date_of("arrival_ts"))
     .write.mode("errorifexists").partitionBy("arrival_date").parquet(out))
    return spark.read.parquet(out).select(*cols)


TOPIC_DEDUP_SQL = "SELECT DISTINCT * FROM action_feed"


def action_minutes(actions_df: DataFrame) -> DataFrame:
    """Per UTC minute of ts and evid: messages and distinct devices."""
    return (actions_df.withColumn("minute", ts_utc_minute_start("ts"))
            .groupBy("minute", "evid")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("mid").alias("devices")))


STREAM_ACTION_MINUTES_SQL = """
WITH a AS (SELECT DISTINCT * FROM action_feed)
SELECT make_timestamp(ts // 60000 * 60000 * 1000) AS minute, evid,
       count(*) AS actions, count(DISTINCT mid) AS devices
FROM a GROUP BY ALL
"""
