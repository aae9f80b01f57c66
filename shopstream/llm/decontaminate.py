"""Benchmark decontamination: find benchmark passages in corpus documents.

Every run of 13 words of a benchmark item is a test string (a shorter item is
one test string as a whole).  Documents are searched for all of them at once
with the Wu-Manber method, whose alphabet here are words: a table over blocks
of two words says how far the search may jump when no test string can end at
the current word, a second one lists the few strings to try when one may, and
a direct comparison settles each case.  Most documents are read in jumps of
about twelve words.

The test strings are put into search tables of at most ``strings_per_table``
strings.  One table is broadcast per pass, so its size is bounded; a larger
benchmark takes further passes over the documents, and the passes' hits are
merged per document.

Odd input: a null or wordless text has no words and is never contaminated; a
null item is left out; items that share a text are all reported; repeated
documents are searched and reported one by one; without benchmark items every
document is clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table, rename_free

WINDOW = 13

# Bytes that part words: ASCII other than digits and lower-case letters.
_PART = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_PART).split()


class WordSearch:
    """Wu-Manber search for word sequences of one length."""

    def __init__(self, length: int, strings: dict[tuple[bytes, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = {}
        self.items = strings
        for s in strings:
            for end in range(self.block, length + 1):
                key = s[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.default), length - end)
            self.bucket.setdefault(s[-self.block:], []).append(s)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start of every occurrence, with the string that occurs there."""
        block, length, default = self.block, self.length, self.default
        shift, n, end = self.shift.get, len(words), self.length
        while end <= n:
            key = tuple(words[end - block:end])
            jump = shift(key, default)
            if jump:
                end += jump
                continue
            start = end - length
            found = tuple(words[start:end])
            if any(found == s for s in self.bucket[key]):
                yield start, found
            end += 1


def _searches(strings: list[tuple[str, list[bytes]]]) -> list[WordSearch]:
    """One search per string length."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
    for item, words in strings:
        by_length.setdefault(len(words), {}).setdefault(tuple(words), []).append(item)
    return [WordSearch(n, found) for n, found in by_length.items()]


def _runs(starts: list[int], length: int) -> list[dict]:
    """Occurrences of one length as merged word ranges."""
    out: list[list[int]] = []
    for s in sorted(starts):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], s + length)
        else:
            out.append([s, s + length])
    return [{"start": a, "end": b} for a, b in out]


_HITS = "struct<start:int,end:int>"


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   strings_per_table: int = 200_000) -> DataFrame:
    """Occurrences of benchmark items in documents.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.
    Returns one row per document row: doc_id, n_words, hits (merged ranges of
    words inside occurrences) and items (ids, as text, of items that occur).
    """
    spark = documents.sparkSession
    name = rename_free(documents, "row_key")
    docs = documents.select("doc_id", "text", F.monotonically_increasing_id().alias(name))

    def strings_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text)
                for i in range(max(len(words) - window, 0) + 1 if words else 0):
                    ids.append(item)
                    rows.append(words[i:i + window])
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array(ids, pa.string()), "words": pa.array(rows, pa.list_(pa.binary()))})

    strings = (benchmark.where(F.col("item_id").isNotNull())
               .select(F.col("item_id").cast("string"), "text")
               .mapInArrow(strings_in, "item_id string, words array<binary>").distinct())

    def search_with(table) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = _searches(table.value)
            for batch in batches:
                counts, hits, items = [], [], []
                for text in batch["text"].to_pylist():
                    words, ranges, seen = words_of(text), [], set()
                    for s in searches:
                        starts = []
                        for start, found in s.find(words):
                            starts.append(start)
                            seen.update(s.items[found])
                        ranges += _runs(starts, s.length)
                    counts.append(len(words))
                    hits.append(ranges)
                    items.append(sorted(seen))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], batch[name], pa.array(counts, pa.int64()),
                    pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(items, pa.list_(pa.string()))],
                    names=["doc_id", name, "n_words", "hits", "items"])
        return docs.mapInArrow(search, f"doc_id {id_type}, {name} bigint, n_words bigint, "
                                       f"hits array<{_HITS}>, items array<string>")

    id_type = documents.schema["doc_id"].dataType.simpleString()
    passes, part = [], []
    for row in strings.toLocalIterator():
        part.append((row["item_id"], [bytes(w) for w in row["words"]]))
        if len(part) == strings_per_table:
            passes.append(search_with(spark.sparkContext.broadcast(part)))
            part = []
    if part or not passes:
        passes.append(search_with(spark.sparkContext.broadcast(part)))
    found = passes[0]
    if len(passes) > 1:
        for other in passes[1:]:
            found = found.unionByName(other)
        found = (found.groupBy("doc_id", name).agg(
            F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
            F.flatten(F.collect_list("items")).alias("items")))
    return found.select("doc_id", "n_words", F.array_sort("hits").alias("hits"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def covered_words(hits: Column) -> Column:
    """Words covered by sorted ranges that may overlap."""
    return F.aggregate(
        hits, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, h: F.struct(
            (acc["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], acc["upto"])))
            .alias("n"), F.greatest(acc["upto"], h["end"]).alias("upto")),
        lambda acc: acc["n"]).cast("bigint")


def contamination(documents: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """Per document, its words inside benchmark passages and the verdict.

    A document is contaminated when at least ``min_percent`` of its words,
    and at least one, lie inside an occurrence.
    """
    found = find_benchmark(documents, benchmark)
    df = found.withColumn("n_hit", covered_words(F.col("hits")))
    return df.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), "items",
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
        .alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones, columns unchanged."""
    bad = contamination(documents, benchmark).where("contaminated").select("doc_id")
    return documents.join(bad, "doc_id", "left_anti").select(*documents.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every corpus document by the benchmark's items."""
    df = contamination(corpus_table(spark, data_dir, "documents", "doc_id", "text"),
                       corpus_table(spark, data_dir, "benchmark", "item_id", "text"))
    return df.select("doc_id", "n_words", "n_hit", "n_items",
                     F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
