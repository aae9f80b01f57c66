"""Personal data: fixed forms first, then forms learned from their contexts.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by their written form.  These finds are seeds.  The words around a
seed ("call me at _", "_ is my card") form patterns, and strings that merely
could be an identifier of a kind (a number without its country code, a card
with a mistyped digit, "name (at) example.com") form the unknown instances.
Spark scores the graph of patterns and instances in turns: a pattern is as
good as the share of good instances it surrounds, an instance as good as its
patterns.  Unknown instances of confident patterns are reported as well;
seeds always stay.

Only short contexts and values leave the scan, and all scores are sums, so a
pattern or value in a third of all documents is added up before it is
shuffled.

Odd input: a null or empty text has no finds; very long runs of digits or
letters are read once; repeated rows give a result row each; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table, rename_free
from shopstream.session import stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What an identifier outside the fixed forms may look like, by kind.
_LOOSE = {
    "email": re.compile(r"[\w.%+-]{1,64} ?[(\[{]at[)\]}] ?[\w-]{1,63}(?: ?(?:\.|[(\[{]dot[)\]}]) ?[\w-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){3,7}(?::?[0-9A-Fa-f]{1,4})(?![\w:])"),
    "card": re.compile(r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){11,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,11}(?![\w-])"),
}
_WORD = re.compile(r"[^\W\d_]{1,30}[:=]?")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Finds of the fixed forms as (kind number, start, end), by kind, then start.

    Matches of one kind do not overlap; one that fails its check is dropped.
    """
    out, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            before = text[max(last, text.rfind("@", last, m.start()) + 1):m.start()]
            name = len(before) - len(before.rstrip(_LOCAL))
            if name:
                last = m.end()
                out.append((0, m.start() - name, last))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((3, *m.span()))
    return out


def contexts(text: str, start: int, end: int) -> list[str]:
    """Patterns around a span: the two words before it, and the words on both sides."""
    left = _WORD.findall(text[max(0, start - 64):start].lower())[-2:]
    right = _WORD.findall(text[end:end + 32].lower())[:1]
    out = []
    if len(left) == 2:
        out.append(f"{left[0]} {left[1]} _")
    if left and left[-1][-1] in ":=":
        out.append(f"{left[-1]} _")
    if left and right:
        out.append(f"{left[-1]} _ {right[0]}")
    return out


def mentions(text: str) -> tuple[list[tuple], list[tuple]]:
    """Base spans, and all seeds and possible identifiers with value and patterns."""
    base = base_spans(text)
    taken: list[tuple[int, int]] = []  # disjoint and sorted, so only neighbours can overlap a find
    for s, e in sorted((s, e) for _, s, e in base):
        if taken and s < taken[-1][1]:
            s, e = taken[-1][0], max(e, taken.pop()[1])
        taken.append((s, e))
    found = [(k, s, e, True) for k, s, e in base]
    for k, kind in enumerate(KINDS):
        if kind == "email" and not any(at in text for at in ("(at", "[at", "{at")):
            continue
        for m in _LOOSE[kind].finditer(text):
            at = bisect(taken, m.span())
            if (not at or taken[at - 1][1] <= m.start()) and (at == len(taken) or taken[at][0] >= m.end()):
                found.append((k, *m.span(), False))
                taken.insert(at, m.span())
    return base, [(k, s, e, re.sub(r"[\s().-]+", "", text[s:e]).lower(), seed, contexts(text, s, e))
                  for k, s, e, seed in found]


_SPAN = "struct<kind:int,start:int,end:int>"


def scan(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, text_key, row_key, base spans and mentions."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([*span, pa.field("value", pa.string()), pa.field("seed", pa.bool_()),
                         pa.field("patterns", pa.list_(pa.string()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, near = [], []
            for text in batch["text"].to_pylist():
                b, m = mentions(text or "")
                base.append([dict(zip(("kind", "start", "end"), x)) for x in b])
                near.append([dict(zip(("kind", "start", "end", "value", "seed", "patterns"), x))
                             for x in m])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], batch["row_key"],
                 pa.array(base, pa.list_(span)), pa.array(near, pa.list_(mention))],
                names=["doc_id", "text_key", "row_key", "base", "mentions"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                            F.monotonically_increasing_id().alias("row_key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, text_key bigint, row_key bigint, "
                           f"base array<{_SPAN}>, mentions array<struct<kind:int,start:int,end:int,"
                           "value:string,seed:boolean,patterns:array<string>>>")


def score_instances(edges: DataFrame, rounds: int = 3, min_seeds: int = 3,
                    min_confidence: float = 0.6) -> DataFrame:
    """Score unknown values by the patterns they occur in.

    ``edges`` has kind, value, pattern and seed, distinct.  A pattern counts
    once it surrounds at least ``min_seeds`` good values of a kind and they
    are at least ``min_confidence`` of its values.  Returns kind, value and
    score of the unknown values that some such pattern surrounds.
    """
    known = edges.groupBy("kind", "value").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(rounds):
        patterns = (edges.join(known, ["kind", "value"]).groupBy("kind", "pattern")
                    .agg(F.sum("score").alias("good"), F.count(F.lit(1)).alias("n"))
                    .where((F.col("good") >= min_seeds)
                           & (F.col("good") >= min_confidence * F.col("n")))
                    .select("kind", "pattern", (F.col("good") / (F.col("n") + 0.5)).alias("trust")))
        scored = (edges.join(patterns, ["kind", "pattern"], "left").groupBy("kind", "value")
                  .agg(F.max("seed").alias("seed"),
                       (1 - F.exp(F.sum(F.log1p(-F.coalesce("trust", F.lit(0.0)))))).alias("score")))
        known = stored(scored.select("kind", "value", "seed", F.when(F.col("seed"), 1.0)
                                     .otherwise(F.col("score")).alias("score")), "pii")
    return known.where(~F.col("seed") & (F.col("score") >= min_confidence)).drop("seed")


def find_pii(documents: DataFrame) -> DataFrame:
    """Personal data of each document (doc_id, text): doc_id, text_key, base and added spans."""
    scanned = stored(scan(documents), "pii")
    near = scanned.where(F.size("mentions") > 0).select("row_key", F.inline("mentions"))
    edges = stored(near.select("kind", "value", F.explode("patterns").alias("pattern"), "seed")
                   .groupBy("kind", "value", "pattern").agg(F.max("seed").alias("seed")), "pii")
    added = (near.where(~F.col("seed")).join(score_instances(edges), ["kind", "value"], "left_semi")
             .groupBy("row_key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    return scanned.join(added, "row_key", "left").select(
        "doc_id", "text_key", "base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))
        .alias("added"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each find replaced by its kind in brackets; n_chars follows the text."""
    doc, key, found = (rename_free(documents, n) for n in ("doc", "key", "found"))
    spans = (find_pii(documents).where(F.size("base") + F.size("added") > 0)
             .select(F.col("doc_id").alias(doc), F.col("text_key").alias(key),
                     F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
                         s["start"], s["end"], s["kind"]))).alias(found))
             .dropDuplicates([doc, key]))
    both = documents.join(spans, F.col("doc_id").eqNullSafe(F.col(doc))
                          & (F.xxhash64("text") == F.col(key)), "left")
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    # text up to each span, its label, and at last the rest of the text; overlapping
    # spans have one label
    cut = F.aggregate(
        found, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
            acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(acc["out"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"]),
                     F.get(labels, s["kind"])).alias("out"), s["end"].alias("at"))),
        lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))))
    clean = both.withColumn("text", F.when(F.col(found).isNotNull(), cut)
                            .otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(found).isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return clean.select(*documents.columns)


def corpus_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every corpus document: counts per kind and all spans."""
    found = find_pii(corpus_table(spark, data_dir, "documents", "doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
