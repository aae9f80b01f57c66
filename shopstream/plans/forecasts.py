"""Forecast of which devices return the next day.

How many of the past days a device was active says most about the next one,
but taken as a rate it is too bold for devices known for a few days.  So every
past day is left out in turn: among devices active on j of the other days, the
share that was active on the day left out is a fair estimate for a device with j
active days.  These shares need only the number of devices per count of active
days; a line through them gives every device's score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.columns import ts_utc_date
from shopstream.sources import read_table


def return_scores(launches: DataFrame, day: str | None = None, window_days: int = 28) -> DataFrame:
    """Probability of a launch on ``day`` for each device of ``launches`` (mid, ts) seen before it.

    ``day`` defaults to the date after the last launch.  Activity counts in the last
    ``window_days`` days, or since the first launch where that is later.  Rows without
    a device are left out; repeated rows change nothing; without launches the result
    is empty.  A single day of history gives every device the score 2/3.
    """
    active = launches.where(F.col("mid").isNotNull()).select("mid", ts_utc_date("ts").alias("date"))
    end = F.date_add(F.max("date"), 1)
    if day is not None:
        end = F.lit(day).cast("date")
        active = active.where(F.col("date") < end)
    # one row: the days that count
    span = active.agg(end.alias("end"), F.min("date").alias("first")).select(
        "end", F.least(F.date_diff("end", "first"), F.lit(window_days)).alias("days"))
    recent = F.col("date") >= F.date_sub("end", F.col("days"))
    devices = (active.join(F.broadcast(span)).groupBy("mid")
               .agg(F.count_distinct(F.when(recent, F.col("date"))).alias("k"), F.first("days").alias("days")))

    # at most window_days + 1 rows from here on: devices per count of active days
    counts = devices.groupBy("k", "days").agg(F.count(F.lit(1)).alias("n"))
    # a device active on k days shows, per active day left out, k - 1 others and a return,
    # and per other day left out, k others and none
    trials = counts.select(F.explode(F.array(
        F.struct((F.col("k") - 1).alias("x"), F.lit(1.0).alias("y"), (F.col("n") * F.col("k")).alias("w")),
        F.struct(F.col("k").alias("x"), F.lit(0.0).alias("y"),
                 (F.col("n") * (F.col("days") - F.col("k"))).alias("w")))).alias("t")).select("t.*")
    # devices without any other active day would be unknown, so they say nothing about known ones
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    line = (trials.where((x > 0) & (w > 0))
            .agg(F.sum(w).alias("sw"), (F.sum(w * x) / F.sum(w)).alias("mx"), (F.sum(w * y) / F.sum(w)).alias("my"),
                 F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"))
            .select("mx", "my", F.coalesce(F.try_divide(
                F.col("sxy") - F.col("sw") * F.col("mx") * F.col("my"),
                F.col("sxx") - F.col("sw") * F.col("mx") * F.col("mx")), F.lit(0.0)).alias("slope")))
    others = F.col("k") * (F.col("days") - 1) / F.col("days")
    fitted = F.col("my") + F.col("slope") * (others - F.col("mx"))
    plain = (F.col("k") + 1) / (F.col("days") + 2)
    return devices.join(F.broadcast(line)).select(
        "mid", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(fitted, plain))).alias("score"))


def device_return_forecast(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """How likely each known device is to launch the app on ``day`` (the day after the last launch)."""
    return return_scores(read_table(spark, data_dir, "launch_feed").select("mid", "ts"), day)
