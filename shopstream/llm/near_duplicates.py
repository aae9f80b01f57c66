"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct five-word shingles.  Two documents are
linked when their sets' Jaccard similarity is at least 0.75; linked documents
form groups, of which one document stays.

1. Each text is reduced, where it is read, to the size of its set, a key of
   the whole set, band keys (hashes of five MinHash values each) and an odd
   sketch: each of the set's smallest hashes, a MinHash sample without
   replacement, flips one bit of a bitmap.  The bits in which two sketches differ
   estimate how many samples differ, most precisely for very similar sets.
2. Documents with equal sets collapse to the one with the smallest id.
3. Documents that share a band key are candidates.  To stay linear in large
   groups, each document is first compared with one other alone: of its buckets'
   most central members, which share most band keys with others, the one it meets
   most often.  Further rounds compare more and more members with those of other
   groups.  Only a document that all others in its bucket were compared with
   leaves it, and a bucket is settled when
   the rest of it is one group, so no two candidates in different groups stay
   untested.
4. Sketches drop most false candidates; the rest are confirmed on the full
   shingle sets.

Odd input: a text without words, or a null one, has an empty set and is linked
with nothing; fewer than five words are one shingle; null or repeated ids
with equal texts fall together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table
from shopstream.operators.graph import connected_components
from shopstream.session import stored

SHINGLE = 5
ROWS, BANDS = 5, 40
SAMPLES = 512        # smallest hashes of a set that its sketch holds
SKETCH_BITS = 1024
MIN_PERCENT = 75

# Two samples of large sets may share fewer shingles than expected; this is five
# standard deviations of how many they then differ by.
SLACK = 100

GROWTH = 8      # times as many members of a bucket are compared in each further round
BLOCK = 2_000   # members of a bucket that one task compares

_RANDOM = np.random.default_rng(20240301)
_FACTORS = _RANDOM.integers(1, 2 ** 63, ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2 ** 63, ROWS * BANDS, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 2 ** 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text.

    Words are runs of non-blank characters with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE, len(words))
    total = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        total += h[k:len(h) - width + 1 + k] * _PLACES[k]
    return np.unique(mix(total + np.uint64(width)))


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (one row of BANDS) and odd sketch of each non-empty set."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    joined = np.concatenate(sets)
    low = np.empty((len(sets), ROWS * BANDS), np.uint64)
    for i, (a, b) in enumerate(zip(_FACTORS, _OFFSETS)):
        low[:, i] = np.minimum.reduceat(joined * a + b, starts)
    samples = mix(low + np.arange(1, ROWS * BANDS + 1, dtype=np.uint64))
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(ROWS):
        bands = mix(bands + samples[:, k::ROWS])
    lowest = [s[:SAMPLES] for s in sets]  # sets are sorted
    row = np.repeat(np.arange(len(sets)), [len(s) for s in lowest])
    bit = (np.concatenate(lowest) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount(row * SKETCH_BITS + bit, minlength=len(sets) * SKETCH_BITS) & 1
    return bands, np.packbits(flips.astype(np.uint8).reshape(len(sets), -1), axis=1).view(np.int64)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Set size, set key, band keys and odd sketch of each document (doc_id, text)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].to_pylist()
            at = 0
            while at < len(texts):
                sets, size, first = [], 0, at
                while at < len(texts) and size < 60_000:
                    sets.append(shingles(texts[at]))
                    size += len(sets[-1])
                    at += 1
                full = [s for s in sets if len(s)]
                rows = np.cumsum([bool(len(s)) for s in sets]) - 1
                bands, odd = signatures(full) if full else (None, None)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.slice(first, at - first).cast(pa.int64()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([
                        np.array([mix(s).sum(), mix(s + np.uint64(1)).sum()], np.uint64).tobytes()
                        if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([bands[r].view(np.int64) if len(s) else None
                                       for s, r in zip(sets, rows)], pa.list_(pa.int64())),
                    "sketch": pa.array([odd[r] if len(s) else None for s, r in zip(sets, rows)],
                                       pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, "
                "sketch array<bigint>")


def may_link(a: Column, b: Column) -> Column:
    """Whether two odd sketches (size of the set, bits) leave room for a similarity of MIN_PERCENT.

    Sketches never differ in more bits than their samples do in shingles, so for
    sets sampled whole nothing is lost.
    """
    bits = sum((F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    larger = F.greatest(a["size"], b["size"])
    common = (a["size"] + b["size"]) * (MIN_PERCENT / (100 + MIN_PERCENT)) * F.least(F.lit(1.0), SAMPLES / larger)
    differ = F.least(a["size"], F.lit(SAMPLES)) + F.least(b["size"], F.lit(SAMPLES)) - 2 * common
    return bits <= differ + F.when(larger > SAMPLES, SLACK).otherwise(0.001)


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([shingles(t).tobytes() for t in batch["text"].to_pylist()],
                                           pa.binary())], names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # the candidates grow with the corpus, so they are never broadcast
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
              .hint("merge"))
    sets = stored(documents.select(F.col("doc_id").cast("bigint"), "text")
                  .join(wanted, "doc_id", "left_semi")
                  .mapInArrow(shingle_sets, "doc_id bigint, shingles binary"), "near-duplicates")
    both = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .select("a", "b", "x", "y"))
    return both.mapInArrow(compare, "a bigint, b bigint")


def leads(leaders: int) -> Column:
    """Whether a row is among the about ``leaders`` of its bucket's ``size`` to be compared next."""
    return F.pmod(F.xxhash64("doc_id", F.lit(leaders)), F.col("size")) < leaders


def across_groups(rows: DataFrame, leaders: int) -> DataFrame:
    """Pairs (a, b) of a leading row and a row of another group in its bucket with close sketches.

    Large buckets are dealt out in blocks, each of which meets all leading rows.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    members = rows.select("band", F.pmod(F.xxhash64("doc_id"), blocks).alias("block"), "doc_id",
                          "component", "sketch", leads(leaders).alias("leading"))
    heads = rows.where(leads(leaders)).select(
        "band", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"),
        F.col("doc_id").alias("head"), F.col("component").alias("of"), F.col("sketch").alias("other"))
    return (members.join(heads, ["band", "block"])
            .where((F.col("component") != F.col("of"))
                   & (~F.col("leading") | (F.col("doc_id") < F.col("head")))
                   & (may_link(F.col("sketch"), F.col("other"))))
            .select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b"))
            .distinct())


def duplicate_groups(documents: DataFrame, leaders: int = 3) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id (its smallest doc_id), kept."""
    sketched = stored(sketch_documents(documents), "near-duplicates")
    first = (sketched.where(F.col("set_key").isNotNull()).groupBy("set_key")
             .agg(F.min("doc_id").alias("rep")))
    reps = sketched.join(first, "set_key")
    members = stored(reps.select("doc_id", "rep"), "near-duplicates")
    unique = sketched.join(first.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    sketches = unique.select("doc_id", F.struct(F.col("n_shingles").alias("size"),
                                                F.col("sketch").alias("bits")).alias("sketch"))

    banded = unique.select(F.explode("bands").alias("band"), "doc_id")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = stored(banded.join(shared, "band"), "near-duplicates")
    central = buckets.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    buckets = stored(buckets.join(central, "doc_id").select("band", "doc_id", "weight"),
                     "near-duplicates")

    # first each document against one alone: the most central one that it shares most buckets with
    heads = buckets.groupBy("band").agg(
        F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("head"))
    nearest = (buckets.join(heads, "band").where(F.col("doc_id") != F.col("head"))
               .groupBy("doc_id", "head").agg(F.count(F.lit(1)).alias("shared"))
               .groupBy("doc_id").agg(F.max_by("head", F.struct("shared", -F.col("head"))).alias("head")))
    pairs = nearest.select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")).distinct()
    near = (pairs.join(sketches.toDF("a", "sa"), "a").join(sketches.toDF("b", "sb"), "b")
            .where(may_link(F.col("sa"), F.col("sb"))).select("a", "b"))
    open_rows = buckets.select("band", "doc_id")
    links, tested = None, None
    groups = sketches.select("doc_id", F.col("doc_id").alias("component"))
    while True:
        near = stored(near, "near-duplicates")
        tested = near if tested is None else tested.union(near)
        found = stored(confirmed(near, documents), "near-duplicates")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = connected_components(links).toDF("doc_id", "component")
        labelled = (open_rows.join(groups, "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")))
        # a bucket is settled when all members not yet compared are in one group
        apart = (labelled.groupBy("band").agg(F.min("component").alias("lo"),
                                              F.max("component").alias("hi"),
                                              F.count(F.lit(1)).alias("size"))
                 .where("lo < hi").select("band", "size"))
        open_rows = stored(labelled.join(apart, "band").join(sketches, "doc_id"), "near-duplicates")
        if open_rows.isEmpty():
            break
        leaders *= GROWTH
        near = across_groups(open_rows, leaders).join(tested, ["a", "b"], "left_anti")
        open_rows = open_rows.where(~leads(leaders)).select("band", "doc_id")

    if links is not None:
        members = (members.join(groups.toDF("rep", "component"), "rep", "left")
                   .select("doc_id", F.coalesce("component", "rep").alias("component_id")))
    else:
        members = members.toDF("doc_id", "component_id")
    out = sketched.select("doc_id", "n_shingles").join(members.distinct(), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group, columns unchanged."""
    extra = duplicate_groups(documents).where(~F.col("kept")).select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return duplicate_groups(corpus_table(spark, data_dir, "documents", "doc_id", "text"))
