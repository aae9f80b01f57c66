"""Item recommendations learned from what devices act on together.

A device's latest items vote for the items that other devices act on beside
them; a vote is the share of an item's devices that also act on the other,
drawn towards the other's overall popularity while little is known.  Since
popularity also fills the list, every device gets its full number of items as
long as it has not acted on all there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators.ranking import top_k_per_group
from shopstream.session import stored, tasks_for
from shopstream.sources import read_table


def recommend(actions: DataFrame, k: int = 10, latest: int = 20, neighbours: int = 50,
              doubt: float = 20.0) -> DataFrame:
    """``k`` new items for each device of ``actions`` (mid, itemid, ts): mid, rank, itemid, score.

    A device votes with its ``latest`` items, each for at most ``neighbours`` others;
    ``doubt`` is how many devices popularity alone counts for.
    """
    spark = actions.sparkSession
    seen = stored(actions.where(F.col("mid").isNotNull() & F.col("itemid").isNotNull())
                  .groupBy("mid", "itemid").agg(F.max("ts").alias("ts")), "recommendations")
    devices = seen.groupBy("mid").agg(F.count(F.lit(1)).alias("n_seen"))
    n_devices, n_rows = devices.count(), seen.count()
    counts = seen.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"))
    # the catalogue alone is ordered in one task, reduced to an id and a count
    popular = stored(counts.withColumn("place", F.row_number().over(Window.orderBy(F.desc("n"), "itemid")))
                     .withColumn("share", F.col("n") / F.lit(max(n_devices, 1))), "recommendations")

    votes = stored(top_k_per_group(seen.repartition(tasks_for(spark, n_rows), "mid"),
                                   ["mid"], [F.desc("ts"), F.asc("itemid")], latest)
                   .select("mid", "itemid"), "recommendations")
    other = votes.select("mid", F.col("itemid").alias("other"))
    # pairs are counted in the task that makes them first, so it must not make too many
    together = (votes.repartition(tasks_for(spark, n_devices * latest * latest), "mid").join(other, "mid").where(F.col("itemid") != F.col("other"))
                .groupBy("itemid", "other").agg(F.count(F.lit(1)).alias("both")))
    near = top_k_per_group(together, ["itemid"], [F.desc("both"), F.asc("other")], neighbours)
    learned = near.join(counts, "itemid").select("itemid", "other", (F.col("both") / (F.col("n") + doubt)).alias("vote"))
    weight = (votes.join(counts, "itemid").groupBy("mid")
              .agg(F.avg(F.lit(doubt) / (F.col("n") + doubt)).alias("weight"), F.count(F.lit(1)).alias("voters")))

    voted = votes.join(learned, "itemid").select("mid", F.col("other").alias("itemid"), "vote")
    # as many popular items as a device has seen, and k more, always leave k new ones
    filled = (devices.select("mid", F.explode(F.sequence(F.lit(1), (F.col("n_seen") + k).cast("int"))).alias("place"))
              .join(popular, "place").select("mid", "itemid", F.lit(0.0).alias("vote")))
    known = seen.select("mid", "itemid", F.lit(0.0).alias("vote"), F.lit(True).alias("known"))
    most = 2 * n_rows + n_devices * (latest * neighbours + k)
    candidates = (voted.unionByName(filled).withColumn("known", F.lit(False)).unionByName(known)
                  .repartition(tasks_for(spark, most), "mid")
                  .groupBy("mid", "itemid").agg(F.sum("vote").alias("votes"), F.max("known").alias("known"))
                  .where(~F.col("known"))
                  .join(popular.select("itemid", "share"), "itemid").join(weight, "mid"))
    scored = candidates.withColumn("score", F.col("votes") / F.col("voters") + F.col("weight") * F.col("share"))
    return top_k_per_group(scored, ["mid"], [F.desc("score"), F.asc("itemid")], k).select(
        "mid", F.col("rank").cast("int"), "itemid", "score")


def item_recommendations(spark: SparkSession, data_dir: str, until_ms: int | None = None) -> DataFrame:
    """Ten items for each device that it has not acted on, from actions before ``until_ms`` (all by default)."""
    feed = read_table(spark, data_dir, "action_feed").select("mid", "itemid", "ts")
    return recommend(feed if until_ms is None else feed.where(F.col("ts") < until_ms))
