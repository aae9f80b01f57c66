"""Revenue jobs over the order topic.

An order is what the order table accepts: one row per order id taken from
its smallest msg_id, with a creation time written exactly
``yyyy-MM-dd HH:mm:ss``; date and hour are cut from that text.  The amount
is the text read as a decimal, null when empty or not a number.  Order
status does not matter: cancelled orders count, as in the dashboard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import amount_text_to_decimal, ts_utc_date, whole_number
from shopstream.operators.entities import accepted_orders, order_lines
from shopstream.session import fresh_dir, job_root
from shopstream.sources import read_table, table_path


def orders(spark: SparkSession, data_dir: str, fields: list[str] | None = None,
           days: tuple[Column, Column] | None = None) -> DataFrame:
    """Accepted orders, one per id, in the order table's layout.

    ``fields`` limits the order fields read (id, creation time and amount
    always come), so a job reads only the columns it uses.  ``days`` limits the
    orders to a first and last creation date.  A retry repeats its payload, so
    the dates are tested on the feed's text, before orders are deduplicated.
    """
    feed = read_table(spark, data_dir, "order_feed")
    if days is not None:
        first, last = (d.cast("string") for d in days)
        feed = feed.where((F.col("create_time") >= first)
                          & (F.substring("create_time", 1, 10) <= last))
    return accepted_orders(feed, fields)


ORDERS_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM order_feed)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id) = 1),
o AS (SELECT *, CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
             substr(create_time, 12, 2) AS create_hour,
             CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS amount
      FROM c
      WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

ORDER_LOAD_SQL = ORDERS_SQL + """
SELECT id, province_id, consignee, order_comment,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END
         AS consignee_tel,
       order_status, payment_way, user_id, img_url, amount AS total_amount, expire_time,
       delivery_address, create_time, operate_time, tracking_no, parent_order_id, out_trade_no,
       trade_body, create_date, create_hour
FROM o
"""


def _amount(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", F.col("total_amount").cast("double"))


def revenue_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date: orders, summed amount, orders without an amount, mean amount."""
    o = _amount(orders(spark, data_dir, []))
    per = (o.groupBy("create_date")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("total_amount").cast("double").alias("amount"),
                F.count_if(F.col("total_amount").isNull()).alias("missing_amount")))
    priced = F.col("orders") - F.col("missing_amount")
    return per.withColumn("avg_amount", F.when(priced > 0, F.col("amount") / priced))


REVENUE_DAILY_SERIES_SQL = ORDERS_SQL + """
SELECT create_date, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS amount,
       count(*) FILTER (WHERE amount IS NULL) AS missing_amount,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
FROM o GROUP BY create_date
"""


def _sum0(col: str = "total_amount"):
    return F.coalesce(F.sum(col).cast("double"), F.lit(0.0))


def revenue_by_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date and province id: orders and amount, with the province name."""
    per = (orders(spark, data_dir, ["province_id"]).groupBy("create_date", "province_id")
           .agg(F.count(F.lit(1)).alias("orders"), _sum0().alias("amount")))
    provinces = read_table(spark, data_dir, "provinces").select(
        F.col("province_id").cast("string").alias("pid"), "province_name")
    # the province list is fixed (one row per province), so broadcasting is safe
    named = per.join(F.broadcast(provinces), per["province_id"] == provinces["pid"], "left")
    return named.select("create_date", "province_id", "province_name", "orders", "amount")


REVENUE_BY_PROVINCE_DAY_SQL = ORDERS_SQL + """
SELECT create_date, o.province_id, p.province_name, count(*) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS amount
FROM o LEFT JOIN provinces p ON CAST(p.province_id AS VARCHAR) = o.province_id
GROUP BY create_date, o.province_id, p.province_name
"""


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date and status: orders, amount and share of the day's orders."""
    per = (orders(spark, data_dir, ["order_status"]).groupBy("create_date", "order_status")
           .agg(F.count(F.lit(1)).alias("orders"), _sum0().alias("amount")))
    day = F.sum("orders").over(Window.partitionBy("create_date"))
    return per.withColumn("share", F.col("orders") / day)


ORDER_STATUS_MIX_SQL = ORDERS_SQL + """
SELECT create_date, order_status, count(*) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY create_date) AS share
FROM o GROUP BY create_date, order_status
"""


def payment_way_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date and payment method: orders and amount."""
    return (orders(spark, data_dir, ["payment_way"]).groupBy("create_date", "payment_way")
            .agg(F.count(F.lit(1)).alias("orders"), _sum0().alias("amount")))


PAYMENT_WAY_MIX_SQL = ORDERS_SQL + """
SELECT create_date, payment_way, count(*) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS amount
FROM o GROUP BY create_date, payment_way
"""


def top_buyers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` buyers with the largest total order amount over the whole history.

    Planned as a distributed take-ordered: each partition keeps its best k
    before anything is gathered.
    """
    per = (orders(spark, data_dir, ["user_id"]).where(F.col("user_id").isNotNull())
           .groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).alias("amount_dec")))
    best = per.orderBy(F.desc("amount_dec"), F.asc("user_id")).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("amount_dec"), F.asc("user_id"))).cast("int"))
    return ranked.select("rank", "user_id", "orders", F.col("amount_dec").cast("double").alias("amount"))


TOP_BUYERS_SQL = ORDERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, user_id) AS INTEGER) AS rank, user_id,
       orders, CAST(amount AS DOUBLE) AS amount
FROM (SELECT user_id, count(*) AS orders, coalesce(sum(amount), 0) AS amount
      FROM o WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY amount DESC, user_id LIMIT 20
"""


def first_order_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date: buyers, and buyers placing their first order that day.

    Orders are first reduced to (buyer, date) pairs, so a buyer with a huge
    share of orders is one small row per day before the per-buyer window.
    """
    pairs = (orders(spark, data_dir, ["user_id"]).where(F.col("user_id").isNotNull())
             .select("user_id", "create_date").distinct())
    first = F.min("create_date").over(Window.partitionBy("user_id"))
    return (pairs.withColumn("first_date", first).groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("create_date") == F.col("first_date")).alias("new_buyers")))


FIRST_ORDER_BUYERS_SQL = ORDERS_SQL + """
, b AS (SELECT DISTINCT user_id, create_date FROM o WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(create_date) AS first_date FROM b GROUP BY user_id)
SELECT create_date, count(*) AS buyers,
       count(*) FILTER (WHERE create_date = first_date) AS new_buyers
FROM b JOIN f USING (user_id) GROUP BY create_date
"""


def unknown_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date: orders whose buyer never appears in the user topic."""
    o = orders(spark, data_dir, ["user_id"])
    known = read_table(spark, data_dir, "user_feed").select(F.col("id").alias("known_id")).distinct()
    flagged = o.join(known, o["user_id"] == known["known_id"], "left") \
        .withColumn("unknown", F.col("known_id").isNull())
    return (flagged.groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if("unknown").alias("unknown_orders"),
                 F.coalesce(F.sum(F.when(F.col("unknown"), F.col("total_amount"))).cast("double"),
                            F.lit(0.0)).alias("unknown_amount")))


UNKNOWN_BUYERS_SQL = ORDERS_SQL + """
, k AS (SELECT DISTINCT id AS known_id FROM user_feed)
SELECT create_date, count(*) AS orders,
       count(*) FILTER (WHERE known_id IS NULL) AS unknown_orders,
       coalesce(CAST(sum(amount) FILTER (WHERE known_id IS NULL) AS DOUBLE), 0) AS unknown_amount
FROM o LEFT JOIN k ON o.user_id = k.known_id GROUP BY create_date
"""


def order_hour_totals(order_table: DataFrame) -> DataFrame:
    """Per creation date and hour: orders and summed amount (0 when none)."""
    return (order_table.groupBy("create_date", "create_hour")
            .agg(F.count(F.lit(1)).alias("orders"), _sum0().alias("amount")))


STREAM_ORDER_TOTALS_SQL = ORDERS_SQL + """
SELECT create_date, create_hour, count(*) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS amount
FROM o GROUP BY ALL
"""


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per creation date: approximate median, 90th and 99th percentile of amounts.

    Greenwald-Khanna summaries merged across partitions: no global sort, and
    every value returned is one of the day's amounts.
    """
    o = orders(spark, data_dir, []).where(F.col("total_amount").isNotNull()) \
        .withColumn("amount", F.col("total_amount").cast("double"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = o.groupBy("create_date").agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("q"))
    return per.select("create_date", "n_amounts", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def order_amount_forecast(spark: SparkSession, data_dir: str, before: str | None = None,
                          doubt_weeks: float = 8.0) -> DataFrame:
    """Order amount expected in each hour of the day after the last one with orders (before ``before``).

    Single large orders say little about an hour, so an hour's forecast is its mean
    number of orders times the mean amount of all orders.  The weekday's share of
    orders scales it, drawn towards an ordinary day as if ``doubt_weeks`` more weeks had
    been ordinary.  A day without orders in an hour counts as 0 for that hour.
    """
    o = orders(spark, data_dir, [])
    if before is not None:
        o = o.where(F.col("create_date") < F.lit(before).cast("date"))
    # at most 24 rows a day from here on
    cells = o.groupBy("create_date", "create_hour").agg(F.count(F.lit(1)).alias("n"), _sum0().alias("amount"))
    span = cells.agg(F.date_add(F.max("create_date"), 1).alias("forecast_date"),
                     (F.date_diff(F.max("create_date"), F.min("create_date")) + 1).alias("history_days"),
                     F.sum("n").alias("orders"), (F.sum("amount") / F.sum("n")).alias("mean_amount"))
    same = F.date_diff("forecast_date", "create_date") % 7 == 0
    weekday = (cells.join(F.broadcast(span)).groupBy("forecast_date", "history_days", "orders", "mean_amount")
               .agg(F.sum(F.when(same, F.col("n")).otherwise(0)).alias("same_orders")))
    daily = F.col("orders") / F.col("history_days")
    factor = ((F.col("same_orders") + doubt_weeks * daily)
              / ((F.floor(F.col("history_days") / 7) + doubt_weeks) * daily))
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("create_hour"))
    per_hour = cells.groupBy("create_hour").agg(F.sum("n").alias("n"))
    return (hours.join(per_hour, "create_hour", "left").join(F.broadcast(weekday), how="left")
            .select("forecast_date", "create_hour",
                    (F.coalesce("n", F.lit(0)) / F.col("history_days") * F.col("mean_amount") * factor)
                    .cast("double").alias("forecast_amount"), "history_days"))


def order_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted order: lines, units and line amount against the stated total."""
    return basket_summary(
        orders(spark, data_dir, []),
        order_lines(read_table(spark, data_dir, "order_detail_feed"), ["order_price", "sku_num"]))


def tables_by_order(spark: SparkSession, data_dir: str, buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """Accepted orders and their lines as tables in equal buckets of the order id.

    Any join or grouping by order on them needs no shuffle, so many reports can
    share the one made here.  About 100 MB to 1 GB a bucket suits large inputs.
    """
    folder = fresh_dir(job_root(spark, "tables_by_order", *[
        table_path(data_dir, t) for t in ("order_feed", "order_detail_feed")]))
    rows = {"orders": (accepted_orders(read_table(spark, data_dir, "order_feed")), "id"),
            "order_lines": (order_lines(read_table(spark, data_dir, "order_detail_feed")), "order_id")}
    tables = []
    for name, (df, key) in rows.items():
        table = f"{name}_{folder.rpartition('-')[2]}"
        (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
         .option("path", f"{folder}/{name}").saveAsTable(table))
        tables.append(spark.table(table))
    return tables[0], tables[1]


def stored_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basket summary from tables stored by order."""
    return basket_summary(*tables_by_order(spark, data_dir))


def basket_summary(o: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order of ``o``: lines, units and line amount against the stated total."""
    num = whole_number("sku_num")
    price = amount_text_to_decimal("order_price")
    per_order = (lines.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(num).alias("units"),
                      F.sum(price * num).alias("line_amount")))
    joined = o.join(per_order, o["id"] == per_order["order_id"], "left")
    line_amount = F.coalesce(F.col("line_amount").cast("double"), F.lit(0.0))
    return joined.select(
        F.col("id").alias("order_id"), "create_date",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        line_amount.alias("line_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        (F.col("total_amount").cast("double") - line_amount).alias("gap"))


ORDER_BASKET_SUMMARY_SQL = ORDERS_SQL + """
, l AS (SELECT * FROM (SELECT DISTINCT * FROM order_detail_feed)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id) = 1),
lp AS (SELECT order_id,
              CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN CAST(sku_num AS BIGINT) END AS n,
              CASE WHEN regexp_full_match(order_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN TRY_CAST(order_price AS DECIMAL(18,2)) END AS p
       FROM l),
s AS (SELECT order_id, count(*) AS lines, sum(n) AS units, sum(p * n) AS line_amount
      FROM lp GROUP BY order_id)
SELECT o.id AS order_id, o.create_date, coalesce(s.lines, 0) AS lines,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       coalesce(CAST(s.line_amount AS DOUBLE), 0) AS line_amount,
       CAST(o.amount AS DOUBLE) AS total_amount,
       CAST(o.amount AS DOUBLE) - coalesce(CAST(s.line_amount AS DOUBLE), 0) AS gap
FROM o LEFT JOIN s ON s.order_id = o.id
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    An order's basket is its set of distinct products, so repeated lines do
    not count twice.  Pairs are formed within a basket only.
    """
    lines = order_lines(read_table(spark, data_dir, "order_detail_feed"), ["sku_id"])
    baskets = (lines.where(F.col("sku_id").isNotNull())
               .join(orders(spark, data_dir, []).select(F.col("id").alias("order_id")), "order_id")
               .select("order_id", "sku_id").distinct())
    n = baskets.select(F.count_distinct("order_id")).scalar()
    single = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (baskets.toDF("order_id", "sku_a").join(baskets.toDF("order_id", "sku_b"), "order_id")
             .where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(single.toDF("sku_a", "orders_a"), "sku_a")
            .join(single.toDF("sku_b", "orders_b"), "sku_b")
            .select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * n / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = ORDERS_SQL + """
, l AS (SELECT * FROM (SELECT DISTINCT * FROM order_detail_feed)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id) = 1),
b AS (SELECT DISTINCT l.order_id, l.sku_id FROM l JOIN o ON o.id = l.order_id
      WHERE l.sku_id IS NOT NULL),
s AS (SELECT sku_id, count(*) AS n FROM b GROUP BY sku_id),
p AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL)
SELECT p.sku_a, p.sku_b, p.orders, a.n AS orders_a, c.n AS orders_b,
       p.orders * (SELECT count(DISTINCT order_id) FROM b) / (a.n * c.n) AS lift
FROM p JOIN s a ON a.sku_id = p.sku_a JOIN s c ON c.sku_id = p.sku_b
"""


def account_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: accounts that visit, click an item, add to the cart and order.

    Each feed is reduced to one row per day and account before anything is
    joined, so retries, replays and very active accounts do not matter.
    """
    def seen(feed: str, *flags: Column) -> DataFrame:
        rows = read_table(spark, data_dir, feed).where(F.col("uid").isNotNull())
        return rows.select(ts_utc_date("ts").alias("log_date"), F.col("uid").alias("account"),
                           F.lit(True).alias("visits"), *flags, F.lit(False).alias("buys"))

    def did(evid: str) -> Column:
        return F.coalesce(F.col("evid") == evid, F.lit(False))

    no = F.lit(False)
    buyers = orders(spark, data_dir, ["user_id"]).where(F.col("user_id").isNotNull()).select(
        F.col("create_date").alias("log_date"), F.col("user_id").alias("account"),
        no.alias("visits"), no.alias("clicks"), no.alias("adds"), F.lit(True).alias("buys"))
    accounts = (seen("launch_feed", no.alias("clicks"), no.alias("adds"))
                .unionByName(seen("action_feed", did("clickItem").alias("clicks"),
                                  did("addCart").alias("adds")))
                .unionByName(buyers).groupBy("log_date", "account")
                .agg(*[F.max(c).alias(c) for c in ("visits", "clicks", "adds", "buys")]))
    per = accounts.groupBy("log_date").agg(
        F.count_if("visits").alias("visitors"), F.count_if("clicks").alias("clickers"),
        F.count_if("adds").alias("cart_adders"), F.count_if("buys").alias("buyers"),
        F.count_if(F.col("visits") & F.col("buys")).alias("converted"))
    return per.withColumn("conversion", F.try_divide("converted", "visitors"))


ACCOUNT_CONVERSION_DAILY_SQL = ORDERS_SQL + """
, v AS (SELECT CAST(epoch_ms(ts) AS DATE) AS log_date, uid AS account, true AS visits,
               false AS clicks, false AS adds, false AS buys FROM launch_feed WHERE uid IS NOT NULL
        UNION ALL
        SELECT CAST(epoch_ms(ts) AS DATE), uid, true, coalesce(evid = 'clickItem', false),
               coalesce(evid = 'addCart', false), false FROM action_feed WHERE uid IS NOT NULL
        UNION ALL
        SELECT create_date, user_id, false, false, false, true FROM o WHERE user_id IS NOT NULL),
a AS (SELECT log_date, account, bool_or(visits) AS visits, bool_or(clicks) AS clicks,
             bool_or(adds) AS adds, bool_or(buys) AS buys FROM v GROUP BY ALL)
SELECT log_date, count(*) FILTER (WHERE visits) AS visitors,
       count(*) FILTER (WHERE clicks) AS clickers, count(*) FILTER (WHERE adds) AS cart_adders,
       count(*) FILTER (WHERE buys) AS buyers, count(*) FILTER (WHERE visits AND buys) AS converted,
       count(*) FILTER (WHERE visits AND buys) / nullif(count(*) FILTER (WHERE visits), 0) AS conversion
FROM a GROUP BY log_date
"""


# Levels of the subtotals, with the columns each groups by.
SUBTOTALS = {"province_day": ["create_date", "region_name", "province_id"],
             "region_day": ["create_date", "region_name"], "day": ["create_date"],
             "province": ["region_name", "province_id"], "region": ["region_name"], "total": []}


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amounts by province, region and day, with every subtotal and the grand total.

    Orders are counted once per day and province; all levels add up those rows.
    """
    provinces = read_table(spark, data_dir, "provinces").select(
        F.col("province_id").cast("string").alias("pid"), "region_name")
    per = (orders(spark, data_dir, ["province_id"]).groupBy("create_date", "province_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total")))
    # the province list is fixed (one row per province), so broadcasting is safe
    per = per.join(F.broadcast(provinces), per["province_id"] == provinces["pid"], "left")
    columns = ["create_date", "region_name", "province_id"]
    grouped = (per.groupingSets([[F.col(c) for c in keys] for keys in SUBTOTALS.values()], *columns)
               .agg(F.grouping_id(*columns).alias("level_id"), F.sum("n").alias("orders"),
                    F.coalesce(F.sum("total").cast("double"), F.lit(0.0)).alias("amount")))
    # grouping_id has a bit for every column that a level does not group by
    level = F.create_map(*[F.lit(x) for name, keys in SUBTOTALS.items() for x in (
        sum((c not in keys) << (2 - i) for i, c in enumerate(columns)), name)])
    return (grouped.where("orders > 0")
            .select(level[F.col("level_id").cast("int")].alias("level"), *columns, "orders", "amount"))


REVENUE_SUBTOTALS_SQL = ORDERS_SQL + """,
r AS (SELECT o.create_date, o.province_id, p.region_name, o.amount
      FROM o LEFT JOIN provinces p ON CAST(p.province_id AS VARCHAR) = o.province_id)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS level, " + ", ".join(c if c in keys else f"NULL AS {c}" for c in (
        "create_date", "region_name", "province_id"))
    + ", count(*) AS orders, coalesce(CAST(sum(amount) AS DOUBLE), 0) AS amount FROM r"
    + (f" GROUP BY {', '.join(keys)}" if keys else " HAVING count(*) > 0")
    for name, keys in SUBTOTALS.items())
