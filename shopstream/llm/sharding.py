"""Sharding by balanced label propagation: linked documents share a shard.

Training shards should hold about as many documents each, and documents that
belong together (here: with equal texts) should lie in one shard, so that a
later pass over a shard sees all copies.  Groups larger than a shard are cut
into parts, so that a hot group spreads over several shards.  Large groups are
placed first, the largest ahead, each where it fits.  Every other document
starts in a shard picked by its hash from the room that is left.  In each round
a join shows every document which shard most of its linked neighbours are in,
and it moves there as far as the shard's quota allows; whole groups are let in
or turned away together.  At last the surplus of full shards, documents without
links first and large groups last, fills the gaps of the others: row counts then
differ by one at most.

Odd input: a null text has no bytes and forms a group with other null texts; a
null doc_id sorts first; repeated rows are placed one by one; fewer documents
than shards leave some shards empty.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table
from shopstream.session import stored

RECORD_BYTES = 16
LARGE = 64      # a group of at least this part of a shard is placed as a whole


def _fraction(key: str, turn: int) -> Column:
    """A number from 0 to 1 that depends on the key and the round alone."""
    return F.pmod(F.xxhash64(key, F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)


def fit_groups(sizes: dict[int, int], shards: int, quota: int) -> tuple[dict[int, int], list[int]]:
    """Shard of each group, the largest placed first, and the room left in every shard.

    A group goes to the fullest shard that has room for all of it, or else to
    the emptiest one.
    """
    room, placed = [quota] * shards, {}
    for link, n in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        fits = [s for s in range(shards) if room[s] >= n]
        placed[link] = min(fits, key=room.__getitem__) if fits else max(range(shards), key=room.__getitem__)
        room[placed[link]] -= n
    return placed, [max(0, r) for r in room]


def propagate(nodes: DataFrame, shards: int, rounds: int = 6) -> DataFrame:
    """Place large groups, then move other linked rows towards their neighbours' shards.

    ``nodes`` has row_key and link (rows with equal non-null links are
    neighbours).  Returns row_key, link, shard and rank: 0 for rows of large
    groups, 1 for other linked rows, 2 for single ones.  Moves fill no shard
    with more linked rows than its share, as far as hashing spreads them.
    """
    spark = nodes.sparkSession
    total = nodes.count()
    share = max(1, total // shards)
    # only a link with more rows than a shard is cut into parts
    sizes = nodes.where(F.col("link").isNotNull()).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    linked = sizes.where("n > 1").withColumn("parts", F.ceil(F.col("n") / F.lit(share)))
    state = stored(nodes.join(linked, "link", "left").select("row_key", F.when(
        F.col("n").isNotNull(), F.xxhash64("link", F.pmod(F.xxhash64("row_key"), F.col("parts"))))
        .alias("link")), "sharding")
    # at most LARGE groups a shard: bounded by the job, not by the data
    large = {r["link"]: r["n"] for r in state.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") * LARGE >= share).collect()}
    fixed, room = fit_groups(large, shards, share)
    ends = list(accumulate(room if any(room) else [1] * shards))
    spot = F.pmod(F.xxhash64("row_key"), F.lit(ends[-1]))
    start = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= spot))
    places = spark.createDataFrame(list(fixed.items()), "link bigint, fixed int")
    state = stored(state.join(F.broadcast(places), "link", "left").select(
        "row_key", "link", F.coalesce("fixed", start).alias("shard"),
        F.when(F.col("fixed").isNotNull(), 0).when(F.col("link").isNotNull(), 1).otherwise(2)
        .alias("rank")), "sharding")
    # only small groups move; the rows without a link would all meet in one task of the joins
    settled, state = state.where("rank <> 1"), state.where("rank = 1")
    if state.isEmpty():
        return settled
    free = F.broadcast(spark.createDataFrame(list(enumerate(room)), "to int, free bigint"))
    for turn in range(rounds):
        votes = (state.groupBy("link", "shard")
                 .agg(F.count(F.lit(1)).alias("votes")))
        wish = votes.groupBy("link").agg(
            F.max_by("shard", F.struct("votes", F.xxhash64("link", "shard"))).alias("wish"),
            F.sum("votes").alias("members"), F.max("votes").alias("there"))
        # one row per shard: how much room there is and how much wants in
        asked = (wish.where("there < members").groupBy(F.col("wish").alias("to"))
                 .agg(F.sum(F.col("members") - F.col("there")).alias("asked")))
        leaving = (votes.join(wish, "link").where(F.col("shard") != F.col("wish"))
                   .groupBy(F.col("shard").alias("to")).agg(F.sum("votes").alias("leaving")))
        # single rows make way at last, so only linked ones take room
        room = (state.groupBy(F.col("shard").alias("to")).agg(F.count(F.lit(1)).alias("held"))
                .join(free, "to").join(leaving, "to", "left").join(asked, "to", "inner")
                .select("to", (F.greatest(F.lit(0.0), F.col("free") - F.col("held")
                                          + F.coalesce("leaving", F.lit(0))) / F.col("asked"))
                        .alias("let_in")))
        moves = (wish.where("there < members").join(room, wish["wish"] == room["to"])
                 .where(_fraction("link", turn) < F.col("let_in")).select("link", "wish"))
        state = stored(state.join(moves, "link", "left")
                       .select("row_key", "link", F.coalesce("wish", "shard").alias("shard"), "rank"),
                       "sharding")
    return settled.unionByName(state)


def number_within(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Number the rows of each group from 0 in ``order``, without gathering a group in one task.

    Rows are dealt to tasks by ranges of (group, order) and stored; the few
    counts per task and group then tell how many rows come before a task's.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(tasks, group, *order)
                    .sortWithinPartitions(group, *order)
                    .withColumn("task", F.spark_partition_id())
                    .withColumn("line", F.monotonically_increasing_id()), "sharding")
    counts = ranged.groupBy("task", group).agg(F.count(F.lit(1)).alias("n"),
                                               F.min("line").alias("first"))
    before = counts.select("task", group, "first", F.coalesce(F.sum("n").over(
        Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    # at most one row per task and one per group more: bounded by the job, not by the data
    return (ranged.join(F.broadcast(before), ["task", group])
            .withColumn("place", F.col("before") + F.col("line") - F.col("first"))
            .drop("task", "line", "first", "before"))


def balanced_shards(nodes: DataFrame, shards: int) -> DataFrame:
    """Shard and slot (0, 1, ... within the shard) of every row; counts differ by one at most.

    ``nodes`` has row_key and link.  Returns row_key, shard and slot.
    """
    state = propagate(nodes, shards)
    placed = number_within(state, "shard", "rank", "link", "row_key")
    placed = stored(placed.select("row_key", "shard", "place"), "sharding")
    spark = nodes.sparkSession
    held = {r["shard"]: r["n"] for r in
            placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}  # a row per shard
    total = sum(held.values())
    # the larger quotas go to the shards that hold most
    by_size = sorted(range(shards), key=lambda s: (-held.get(s, 0), s))
    quota = {s: total // shards + (i < total % shards) for i, s in enumerate(by_size)}
    over, gaps, over_at, gap_at = [], [], 0, 0
    for s in range(shards):
        n = held.get(s, 0)
        over.append((s, quota[s], over_at))
        over_at += max(0, n - quota[s])
        if n < quota[s]:
            gaps.append((gap_at, gap_at + quota[s] - n, s, n))
            gap_at += quota[s] - n
    limits = spark.createDataFrame(over, "shard int, quota bigint, over_at bigint")
    placed = placed.join(F.broadcast(limits), "shard")
    stay = placed.where("place < quota").select("row_key", "shard", F.col("place").alias("slot"))
    if not gaps:
        return stay
    # surplus rows, numbered over all shards, fill the gaps in order; a row per shard at most
    ranges = F.array(*[F.struct(F.lit(a).cast("bigint").alias("lo"), F.lit(b).cast("bigint").alias(
        "hi"), F.lit(s).alias("to"), F.lit(n).cast("bigint").alias("held")) for a, b, s, n in gaps])
    moved = (placed.where("place >= quota")
             .select("row_key", (F.col("over_at") + F.col("place") - F.col("quota")).alias("at"))
             .withColumn("gap", F.filter(ranges, lambda g: (g["lo"] <= F.col("at"))
                                         & (F.col("at") < g["hi"]))[0]))
    return stay.union(moved.select("row_key", F.col("gap.to").alias("shard"),
                                   (F.col("gap.held") + F.col("at") - F.col("gap.lo")).alias("slot")))


def document_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Place ``documents`` (doc_id, text) in shards, copies of a text together.

    Returns doc_id, size, text_crc32, law (``rows``: counts at most one
    apart), shard, slot and grown_shard (always null under this law).
    """
    text = F.coalesce("text", F.lit(""))
    nodes = stored(documents.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("link"),
        F.monotonically_increasing_id().alias("row_key")), "sharding")
    placed = balanced_shards(nodes.select("row_key", "link"), shards)
    return nodes.join(placed, "row_key").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every corpus document, in 40 shards."""
    return document_shards(corpus_table(spark, data_dir, "documents", "doc_id", "text"))
