"""How the headline figures of a day moved after it closed, because messages came late.

Every figure is a sum of changes, each with the moment its message arrived: a
device's first launch seen on a date, a device whose first date moves, an order.
Adding them up to midnight gives the figure at close, adding all of them the
final one, and the last moment with a change that counts tells since when.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import amount_text_to_decimal, is_exact_datetime
from shopstream.operators.entities import launch_rows, order_candidates
from shopstream.plans.revenue import ORDERS_SQL
from shopstream.sources import read_table

FIGURES = ["dau", "new_mid", "order_amount"]


def figure_changes(launch_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Changes of the figures as messages arrive: log_date, id, arrival_ts, change."""
    def change(rows: DataFrame, day: str, figure: str, by) -> DataFrame:
        return rows.select(F.col(day).alias("log_date"), F.lit(figure).alias("id"), "arrival_ts",
                           by.cast("decimal(38,2)").alias("change"))

    # one row per device and date, so a device's window holds no more rows than there are days
    seen = launch_rows(launch_feed).groupBy("log_date", "mid").agg(F.min("arrival_ts").alias("arrival_ts"))
    before = F.min("log_date").over(Window.partitionBy("mid").orderBy("arrival_ts", "log_date")
                                    .rowsBetween(Window.unboundedPreceding, -1))
    earlier = seen.withColumn("before", before).where(F.col("before").isNull() | (F.col("log_date") < F.col("before")))
    orders = order_candidates(order_feed, ["arrival_ts"]).where(is_exact_datetime("create_time")).select(
        F.to_date(F.substring("create_time", 1, 10)).alias("log_date"), "arrival_ts",
        F.coalesce(amount_text_to_decimal("total_amount"), F.lit(0)).alias("amount"))
    return (change(seen, "log_date", "dau", F.lit(1))
            .unionByName(change(earlier, "log_date", "new_mid", F.lit(1)))
            .unionByName(change(earlier.where(F.col("before").isNotNull()), "before", "new_mid", F.lit(-1)))
            .unionByName(change(orders, "log_date", "order_amount", F.col("amount"))))


def figure_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's figures at its close and in the end, and since when they have been final."""
    changes = figure_changes(
        read_table(spark, data_dir, "launch_feed").select("mid", "ts", "arrival_ts"),
        read_table(spark, data_dir, "order_feed"))
    moments = changes.groupBy("log_date", "id", "arrival_ts").agg(F.sum("change").alias("change"))
    counts = F.col("change") != 0
    in_time = F.unix_micros("arrival_ts") < (F.unix_date("log_date").cast("bigint") + 1) * 86_400_000_000
    figures = moments.groupBy("log_date", "id").agg(
        F.sum(F.when(in_time, F.col("change")).otherwise(0)).alias("at_close"),
        F.sum("change").alias("final_value"), F.max(F.when(counts, F.col("arrival_ts"))).alias("settled_at"))
    # a date has all figures, also those without a message
    dates = figures.groupBy("log_date").agg(F.lit(1).alias("one")).select(
        "log_date", F.explode(F.array(*map(F.lit, FIGURES))).alias("id"))
    return dates.join(figures, ["log_date", "id"], "left").select(
        "log_date", "id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("at_close", "final_value")],
        "settled_at")


FIGURE_RESTATEMENTS_SQL = ORDERS_SQL + """,
l AS (SELECT mid, CAST(epoch_ms(ts) AS DATE) AS d, epoch_us(min(arrival_ts)) AS seen
      FROM launch_feed WHERE mid IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT mid, seen FROM l),
f AS (SELECT t.mid, t.seen, min(l.d) AS d FROM t JOIN l ON l.mid = t.mid AND l.seen <= t.seen GROUP BY ALL),
g AS (SELECT *, lag(d) OVER (PARTITION BY mid ORDER BY seen) AS was FROM f),
x AS (SELECT d, 'dau' AS id, seen, CAST(1 AS DECIMAL(38,2)) AS n FROM l
      UNION ALL SELECT d, 'new_mid', seen, 1 FROM g WHERE was IS DISTINCT FROM d
      UNION ALL SELECT was, 'new_mid', seen, -1 FROM g WHERE was <> d
      UNION ALL SELECT create_date, 'order_amount', epoch_us(arrival_ts), coalesce(amount, 0) FROM o),
m AS (SELECT d, id, seen, sum(n) AS n FROM x GROUP BY ALL),
k AS (SELECT DISTINCT d, unnest(['dau', 'new_mid', 'order_amount']) AS id FROM x)
SELECT d AS log_date, id, CAST(coalesce(sum(n) FILTER (WHERE seen < epoch_us(d + INTERVAL 1 DAY)), 0) AS DOUBLE) AS at_close,
       CAST(coalesce(sum(n), 0) AS DOUBLE) AS final_value, make_timestamp(max(seen) FILTER (WHERE n <> 0)) AS settled_at
FROM k LEFT JOIN m USING (d, id) GROUP BY d, id
"""
