"""Typed views of the raw feeds: the rows every job starts from.

Topic dumps repeat a message when a consumer replays it (an identical row
under the same ``msg_id``) and repeat a payload when a producer retries (a
new ``msg_id``).  The functions here turn each feed into the entity rows the
jobs talk about: one row per message, per order, per line or per user
version.  They are plain DataFrame transformations, so they work on batch
and streaming inputs alike where Spark allows the operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.columns import (
    amount_text_to_decimal,
    is_exact_datetime,
    mask_phone,
    ts_utc_date,
    ts_utc_hour,
)

ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
USER_FIELDS = ["login_name", "user_level", "birthday", "gender"]
KNOWN_ACTIONS = ["coupon", "clickItem", "addCart", "addFavor", "addComment"]


def one_per_message(feed: DataFrame) -> DataFrame:
    """Drop consumer replays: rows sharing a msg_id are copies of one message."""
    return feed.dropDuplicates(["msg_id"])


def keep_first_by(df: DataFrame, keys: list[str], order: list[str],
                  largest: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order`` tuple.

    Planned as an aggregate with map-side partial aggregation, so a hot key
    is collapsed before the shuffle instead of landing whole in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    pick = F.max_by if largest else F.min_by
    return (df.groupBy(*keys)
            .agg(pick(F.struct(*cols), F.struct(*order)).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in cols]))


def with_log_time(df: DataFrame) -> DataFrame:
    """Add the UTC date and two-digit hour of the epoch-millisecond ``ts``."""
    return df.withColumn("log_date", ts_utc_date("ts")).withColumn("log_hour", ts_utc_hour("ts"))


def launch_rows(launch_feed: DataFrame) -> DataFrame:
    """Launch rows with a device, dated by ``ts``; replays are still present.

    Jobs that only take distinct devices or a smallest launch do not need
    the replays removed, which saves a shuffle over the whole feed.
    """
    return with_log_time(launch_feed.where(F.col("mid").isNotNull()))


def launches(launch_feed: DataFrame) -> DataFrame:
    """One row per launch message with a device, dated by ``ts``."""
    return launch_rows(one_per_message(launch_feed))


def action_rows(action_feed: DataFrame) -> DataFrame:
    """Action rows with a device, dated by ``ts``; replays are still present."""
    return with_log_time(action_feed.where(F.col("mid").isNotNull()))


def actions(action_feed: DataFrame) -> DataFrame:
    """One row per action message with a device, dated by ``ts``."""
    return action_rows(one_per_message(action_feed))


def first_launch_per_day(launch_rows_df: DataFrame) -> DataFrame:
    """The daily-active rows: each device's earliest launch of each day.

    Ties on ``ts`` go to the smaller msg_id.  Replays cannot change a
    smallest row, so the input may still hold them.  Columns the input
    lacks are left out, so callers can select only what they use.
    """
    wanted = ["log_date", "mid", "ts", "msg_id", "uid", "appid", "area", "os", "ch", "type",
              "vs", "log_hour"]
    present = [c for c in wanted if c in launch_rows_df.columns]
    return keep_first_by(launch_rows_df.select(*present), ["log_date", "mid"], ["ts", "msg_id"])


def daily_active_table(first_launches: DataFrame) -> DataFrame:
    """Daily-active rows in the stored layout (columns named as the table)."""
    return first_launches.select(
        "mid", "uid", "appid", "area", "os", "ch", F.col("type").alias("logType"), "vs",
        F.col("log_date").alias("logDate"), F.col("log_hour").alias("logHour"), "ts")


def order_candidates(order_feed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per order id, taken from its smallest msg_id, valid or not.

    ``fields`` names the order fields a job needs; the rest are not read.
    """
    if fields is not None:
        keep = ["msg_id", "id", "create_time", "total_amount"]
        order_feed = order_feed.select(*keep, *[f for f in fields if f not in keep])
    return keep_first_by(order_feed, ["id"], ["msg_id"])


def shape_orders(candidates: DataFrame, masked: bool = False) -> DataFrame:
    """Accepted orders in the order table's layout.

    create_time must be a real date and time written yyyy-MM-dd HH:mm:ss;
    date and hour are cut from the text without any zone conversion.  The
    amount becomes a decimal (null when unusable) and the phone is masked,
    unless the rows come from a table that holds ``masked`` phones already.
    """
    ok = candidates.where(is_exact_datetime("create_time"))
    phone = F.col("consignee_tel") if masked else mask_phone("consignee_tel")
    shaped = {"consignee_tel": phone.alias("consignee_tel"),
              "total_amount": amount_text_to_decimal("total_amount").alias("total_amount")}
    out = [shaped.get(c, F.col(c)) for c in ORDER_FIELDS if c in candidates.columns]
    return ok.select(*out,
                     F.try_to_date(F.substring("create_time", 1, 10), "yyyy-MM-dd").alias("create_date"),
                     F.substring("create_time", 12, 2).alias("create_hour"))


def order_rejects(candidates: DataFrame) -> DataFrame:
    """Orders whose creation time is unusable, with the reason."""
    bad = candidates.where(~is_exact_datetime("create_time")
                           | F.col("create_time").isNull())
    reason = F.when(F.col("create_time").isNull() | (F.col("create_time") == ""),
                    F.lit("missing create_time")).otherwise(F.lit("bad create_time"))
    return bad.select("msg_id", "id", reason.alias("reason"))


def accepted_orders(order_feed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The orders the order table holds: one per id, valid creation time.

    With ``fields``, only those order fields (besides id, creation time and
    amount) are read and returned.
    """
    return shape_orders(order_candidates(order_feed, fields))


def order_lines(order_detail_feed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per order line id, from its smallest msg_id (earliest arrival)."""
    if fields is not None:
        keep = ["msg_id", "arrival_ts", "id", "order_id"]
        order_detail_feed = order_detail_feed.select(*keep, *[f for f in fields if f not in keep])
    return keep_first_by(order_detail_feed, ["id"], ["msg_id"])


def latest_users(user_feed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The user dimension: each id's latest version by (arrival_ts, msg_id).

    ``fields`` limits the profile fields read (default: all of them).
    """
    wanted = USER_FIELDS if fields is None else [f for f in USER_FIELDS if f in fields]
    return keep_first_by(user_feed.select("id", "msg_id", "arrival_ts", *wanted),
                         ["id"], ["arrival_ts", "msg_id"], largest=True)
