"""Iterative graph algorithms on DataFrames: PageRank and connected rings.

Both run as a loop of joins and aggregations planned by Spark.  Lineage is
cut with reliable checkpoints (in the session's checkpoint folder) every
few iterations, so a lost executor recomputes one block of iterations, not
the whole history, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root, stored


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
             block: int = 20) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight) rows.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v)/out(u)
    + sum over nodes u without out-edges of rank(u)/N).

    Because pages without out-edges spread their rank like the teleport
    step (uniformly), the vector is the normalised solution x / sum(x) of
    x = (1 - d)/N + d * P'x, where P leaves the missing mass out.  That
    iteration needs no global sum per step, so each step is one join and
    one aggregation over the previous vector.  Iterates in blocks of
    ``block`` steps, checkpointing after each, until the L1 change of a
    block is below ``tolerance``; each step shrinks the error by the damping
    factor, so this always ends.  Returns (node, rank).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # the vector, the nodes and the moves share one hash partitioning on the
    # node id, so a step shuffles only the aggregated inflow
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct()
             .repartition(parts, "node").checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    moves = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
             .repartition(parts, "src").checkpoint())
    base = (1.0 - damping) / n
    x = nodes.withColumn("x", F.lit(1.0 / n)).checkpoint()
    while True:
        previous = x
        for _ in range(block):
            flow = (x.join(moves, x["node"] == moves["src"])
                    .groupBy("dst").agg(F.sum(F.col("x") * F.col("p")).alias("inflow")))
            x = (nodes.join(flow, nodes["node"] == flow["dst"], "left")
                 .select("node", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                         .alias("x")))
        x = x.checkpoint()
        change = (x.alias("a").join(previous.alias("b"), "node")
                  .select(F.sum(F.abs(F.col("a.x") - F.col("b.x")))).first()[0])
        if change is not None and change < tolerance:
            break
    total = x.select(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The connected group of every node of an undirected graph.

    ``edges`` has two columns of one type, a node each.  Returns (node,
    component), component being the group's smallest node.  Each round every
    node, and the node it currently points to, takes the smallest label
    across its edges, then each label is replaced by its label's own label,
    so long chains shrink by about half a round.  Runs until no label
    changes; each round is stored, so a lost executor rereads it.  Joins merge
    sorted rows: broadcasts would pass the labels through the driver every round.
    """
    src, dst = edges.columns
    edges = stored(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                   .where(F.col("u") != F.col("v")).distinct(), "graph")
    labels = stored(edges.select(F.explode(F.array("u", "v")).alias("node"),
                                 F.least("u", "v").alias("component"))
                    .groupBy("node").agg(F.min("component").alias("component")), "graph")
    while True:
        ends = (edges.join(labels.toDF("u", "lu").hint("merge"), "u")
                .join(labels.toDF("v", "lv").hint("merge"), "v")
                .where(F.col("lu") != F.col("lv")))
        hooked = ends.select(F.explode(F.array("u", "v", "lu", "lv")).alias("node"),
                             F.least("lu", "lv").alias("component"))
        lower = (labels.union(hooked).groupBy("node")
                 .agg(F.min("component").alias("component")))
        lower = stored(lower, "graph")
        jumped = (lower.toDF("node", "via")
                  .join(lower.toDF("via", "component").hint("merge"), "via").select("node", "component"))
        changed = jumped.join(labels.toDF("node", "old").hint("merge"), "node")
        new = stored(changed.select("node", "component",
                                    (F.col("component") != F.col("old")).alias("moved")), "graph")
        labels = new.select("node", "component")
        if new.where("moved").isEmpty():
            return labels


def bipartite_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected groups of a two-sided graph given as (left, right) links.

    Returns (left, ring_id) where ring_id is the smallest left id of the group.
    """
    # the prefixes keep the two sides apart and sort left ids first
    edges = links.select(F.concat(F.lit("0"), F.col(left).cast("string")).alias("l"),
                         F.concat(F.lit("1"), F.col(right).cast("string")).alias("r"))
    rings = connected_components(edges).where(F.col("node").startswith("0"))
    return rings.select(F.substring("node", 2, 2 ** 31 - 1).alias(left),
                        F.substring("component", 2, 2 ** 31 - 1).alias("ring_id"))
