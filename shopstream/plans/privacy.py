"""Erasure of accounts' personal data from the raw feeds.

A request names accounts; the job logs every row that names one and writes a
copy of each feed without them.  Rows that count in reports stay, without the
account and, in orders, without the buyer's name, phone, address and comment, so
totals do not move.  User profiles of the accounts are left out.  The feeds
themselves are not touched: their owner swaps in the copies.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans.ingest import parse_posts
from shopstream.session import fresh_dir, job_root, stored
from shopstream.sources import read_table, table_path

# Feeds with the column that numbers their rows.
ROW_KEYS = {"launch_feed": "msg_id", "action_feed": "msg_id", "order_feed": "msg_id",
            "user_feed": "msg_id", "log_lines": "line_id", "binlog_entries": "entry_id"}
# Where a feed's column names the account.
ACCOUNT_COLUMNS = {"launch_feed": "uid", "action_feed": "uid", "order_feed": "user_id", "user_feed": "id"}
# Where a change-log table's row images name the account.
IMAGE_ACCOUNTS = {"order_info": "user_id", "user_info": "id"}
BUYER_FIELDS = ["consignee", "consignee_tel", "delivery_address", "order_comment"]

ACCOUNT_ERASURE_SQL = """
WITH posts AS (SELECT line_id, trim(body, ' \t\n\r') AS b FROM log_lines),
images AS (SELECT entry_id, table_name, unnest(row_images) AS image FROM binlog_entries
           WHERE table_name IN ('order_info', 'user_info')),
cells AS (SELECT entry_id, table_name, unnest(image) AS cell FROM images)
SELECT DISTINCT 'launch_feed' AS table_name, msg_id AS row_key FROM launch_feed WHERE uid = '990000001'
UNION ALL SELECT DISTINCT 'action_feed', msg_id FROM action_feed WHERE uid = '990000001'
UNION ALL SELECT DISTINCT 'order_feed', msg_id FROM order_feed WHERE user_id = '990000001'
UNION ALL SELECT DISTINCT 'user_feed', msg_id FROM user_feed WHERE id = '990000001'
UNION ALL SELECT 'log_lines', line_id FROM posts
WHERE json_type(CASE WHEN json_valid(b) THEN b END) = 'OBJECT' AND json_extract_string(b, '$.uid') = '990000001'
UNION ALL SELECT DISTINCT 'binlog_entries', entry_id FROM cells
WHERE cell.value = '990000001' AND cell.name = CASE table_name WHEN 'order_info' THEN 'user_id' ELSE 'id' END
"""


def _image_names(image: Column, accounts: list[str]) -> Column:
    """Whether a change-log row image belongs to one of the accounts."""
    column = F.create_map(*[F.lit(v) for pair in IMAGE_ACCOUNTS.items() for v in pair])[F.col("table_name")]
    return F.exists(image, lambda cell: F.coalesce((cell["name"] == column) & cell["value"].isin(accounts),
                                                   F.lit(False)))


def _post_account(posts: DataFrame) -> DataFrame:
    """Accepted posts with the account their body names, as text."""
    return parse_posts(posts).withColumn("_uid", F.when(
        F.col("accepted"), F.expr("try_variant_get(try_parse_json(value), '$.uid', 'string')")))


def rows_naming(spark: SparkSession, data_dir: str, accounts: Collection[str]) -> DataFrame:
    """Every row of the feeds below ``data_dir`` that names one of ``accounts``: table_name, row_key."""
    wanted, found = list(accounts), []
    for name, key in ROW_KEYS.items():
        feed = read_table(spark, data_dir, name)
        if name in ACCOUNT_COLUMNS:
            rows = feed.where(F.col(ACCOUNT_COLUMNS[name]).isin(wanted))
        elif name == "log_lines":
            rows = _post_account(feed).where(F.col("_uid").isin(wanted))
        else:
            rows = feed.where(F.col("table_name").isin(list(IMAGE_ACCOUNTS))
                              & F.exists("row_images", lambda image: _image_names(image, wanted)))
        found.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key")).distinct())
    return reduce(DataFrame.unionByName, found)


def _without_accounts(feed: DataFrame, name: str, accounts: list[str]) -> DataFrame:
    """A feed's rows without the accounts and what belongs to them; all else as it was."""
    if name == "user_feed":
        return feed.where(~F.coalesce(F.col("id").isin(accounts), F.lit(False)))
    if name in ACCOUNT_COLUMNS:
        account = ACCOUNT_COLUMNS[name]
        named = F.coalesce(F.col(account).isin(accounts), F.lit(False))
        gone = [account, *(BUYER_FIELDS if name == "order_feed" else [])]
        return feed.select(*[F.when(~named, F.col(c)).alias(c) if c in gone else F.col(c) for c in feed.columns])
    if name == "log_lines":
        # the uid alone is cut from the text; where it is written in an unusual way, the object is written anew
        member = r'"uid"\s*:\s*("[^"\\]*"|[-+.0-9eE]+)'
        cut = F.regexp_replace("body", member, '"uid":null')
        left = F.try_variant_get(F.try_parse_json(F.trim(cut)), "$.uid", "string")
        anew = F.expr("to_json(map_filter(try_cast(try_parse_json(trim(body)) AS map<string, variant>), "
                      "(k, v) -> k != 'uid'))")
        body = F.when(F.regexp_count("body", F.lit(member)).eqNullSafe(1) & left.isNull(), cut).otherwise(anew)
        return _post_account(feed).withColumn("body", F.when(F.col("_uid").isin(accounts), body)
                                              .otherwise(F.col("body"))).select(*feed.columns)
    blank = ["user_id", *BUYER_FIELDS]                     # an empty text stands for SQL NULL in images
    orders = F.transform("row_images", lambda image: F.when(
        _image_names(image, accounts), F.transform(image, lambda cell: F.struct(
            cell["name"].alias("name"),
            F.when(cell["name"].isin(blank), F.lit("")).otherwise(cell["value"]).alias("value"))))
        .otherwise(image))
    users = F.filter("row_images", lambda image: ~_image_names(image, accounts))
    return feed.withColumn("row_images", F.when(F.col("table_name") == "order_info", orders)
                           .when(F.col("table_name") == "user_info", users).otherwise(F.col("row_images")))


def account_erasure(spark: SparkSession, data_dir: str, accounts: Collection[str] = ("990000001",),
                    target_dir: str | None = None) -> DataFrame:
    """Write copies of the feeds without ``accounts``; returns the log of rows concerned.

    The copies go to a new folder below ``target_dir`` (by default, below the job's own
    folder), one ``<feed>.parquet`` each, so any job runs on them as on the feeds.
    Raises an error if a copy still names an account.  ``accounts`` is part of the
    plan: split requests of more than some ten thousand.
    """
    wanted = sorted(set(accounts))
    parent = target_dir or job_root(spark, "account_erasure", *[table_path(data_dir, t) for t in ROW_KEYS],
                                    accounts=wanted)
    copies = fresh_dir(parent)
    for name in ROW_KEYS:
        _without_accounts(read_table(spark, data_dir, name), name, wanted).write.parquet(table_path(copies, name))
    if not rows_naming(spark, copies, wanted).isEmpty():
        raise RuntimeError(f"a copy below {copies} still names an account to erase")
    return stored(rows_naming(spark, data_dir, wanted), "account-erasure-log")
