"""Alignment of two tokenizers over the same texts.

A byte-level and a SentencePiece byte-pair tokenizer cut a text in different
places.  Where tokens of both end at the same byte, a group of tokens is closed;
within a group, tokens are linked if they share a byte.  How often two ids are
linked in the whole corpus tells which id of one vocabulary stands for which of
the other.

Documents are cut into ranges of bytes, so that a very long one is worked on by
many tasks.  A token belongs to the range it ends in.  A range gives a
``Fragment``: the tokens before the first common end, the groups closed within
the range, and the tokens after the last common end.  Neighbouring fragments
join to one in which the group across their border is closed; it does not matter
which are joined first, so a tree of groupings folds a document's ranges.

Both tokenizers start anew at a blank after something else, so a range takes the
text up to the next such blanks on both sides, and strings between them are
encoded once and remembered.

Odd input: a null or empty text, or one that either tokenizer does not give back
byte for byte (for instance with the character U+2581), has no tokens: all its
counts are 0 and ``groups_sha256`` is empty.  Repeated rows count each time, an
empty table gives no rows, other columns are not read.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table, kept_in_worker
from shopstream.llm.pieces import piece_model
from shopstream.session import stored

CUT = re.compile(r"(?<=\S) ")   # no token of either vocabulary reaches over the start of such a blank
FAN_IN = 8                      # fragments joined at once
AT_ONCE = 1 << 21               # characters worked on at once

COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
LINKS = "links array<bigint>, times array<bigint>"
FRAGMENT = ("same boolean, ends boolean, open_a array<bigint>, open_b array<bigint>, groups string, "
            f"{LINKS}, next_a array<bigint>, next_b array<bigint>, n_a bigint, n_b bigint")


class Fragment(NamedTuple):
    """What a stretch of a document tells about its groups."""

    same: bool = True            # whether both tokenizers give the text back
    ends: bool = True            # whether tokens of both end together anywhere, its start included
    open_a: list[int] = []       # tokens up to the first common end
    open_b: list[int] = []
    groups: str = ""             # those closed after it
    links: np.ndarray = np.empty(0, np.int64)   # pairs of ids linked in closed groups
    times: np.ndarray = np.empty(0, np.int64)   # how often each is
    next_a: list[int] = []       # tokens after the last common end
    next_b: list[int] = []
    n_a: int = 0                 # all tokens
    n_b: int = 0


def tally(links: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct link once, with the sum of its times."""
    found, place = np.unique(links, return_inverse=True)
    return found, np.bincount(place, times, len(found)).astype(np.int64)


def byte_of_character() -> dict[str, int]:
    """The character a byte-level vocabulary writes for each byte.

    Printing characters of Latin-1 stand for themselves, others for 256 and up in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encodes with both tokenizers and groups their tokens."""

    def __init__(self, byte_path: str, piece_path: str, remembered: int = 400_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_path)
        byte = byte_of_character()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(byte[c] for c in token)
        names = map(self.b.id_to_piece, range(len(self.b)))
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self.size_a, self.size_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.n_b = len(self.size_b)
        self.seen: dict[str, tuple | None] = {}
        self.remembered = remembered

    def tokens(self, strings: list[str]) -> Iterator[tuple[str, list[int], list[int], bool]]:
        """Each string, its ids by both tokenizers, and whether both give it back."""
        a = self.a.encode_batch_fast([" " + s for s in strings], add_special_tokens=False)
        for s, x, y in zip(strings, a, self.b.encode(strings, num_threads=1)):
            data, x = b" " + s.encode(), x.ids
            y = y or [self.b.piece_to_id("▁")]  # a lone blank, which the model gives an empty text no piece for
            yield s, x, y, (b"".join([self.bytes_a[i] for i in x]) == data
                            and b"".join([self.bytes_b[i] for i in y]) == data)

    def closed(self, a: list[int], b: list[int]) -> tuple[str, list[int]]:
        """Groups and links of tokens that start and end together."""
        if not a:
            return "", []
        size_a, size_b, n_b = self.size_a, self.size_b, self.n_b
        i = j = from_a = from_b = 0
        end_a, end_b = size_a[a[0]], size_b[b[0]]
        groups, links = [], []
        while True:
            links.append(a[i] * n_b + b[j])
            on_a, on_b = end_a <= end_b, end_b <= end_a
            i, j = i + on_a, j + on_b
            if on_a and on_b:
                groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                if i == len(a):
                    return ";".join(groups), links
                from_a, from_b = i, j
            if on_a:
                end_a += size_a[a[i]]
            if on_b:
                end_b += size_b[b[j]]

    def learn(self, strings: Iterable[str]) -> dict[str, tuple | None]:
        """Groups, links and numbers of tokens (b's times 2**32) of strings after a blank; None if not the same."""
        found, strings = {}, list(strings)
        slices = (strings[at:at + 10_000] for at in range(0, len(strings), 10_000))
        for s, a, b, same in chain.from_iterable(map(self.tokens, slices)):
            groups, links = self.closed(a, b) if same else ("", [])
            found[s] = (groups, np.array(links, np.int64).tobytes(), len(a) + (len(b) << 32)) if same else None
        return found

    def whole(self, texts: list[str]) -> Iterator[Fragment]:
        """Fragments of texts that start after a blank and end before one."""
        cut = [t.split(" ") for t in texts]
        # blanks in a row, or after other white space, belong to what follows them
        odd = {s: not s or s[-1].isspace() for s in set().union(*cut)}
        for k, strings in enumerate(cut):
            if any(map(odd.__getitem__, strings)):
                cut[k] = CUT.split(texts[k])
        needed = set().union(*cut)
        new = needed - self.seen.keys()
        if len(self.seen) + len(new) > self.remembered:
            self.seen.clear()
            new = needed
        if new:
            self.seen |= self.learn(new)
        for strings in cut:
            records = list(map(self.seen.__getitem__, strings))
            if None in records:
                yield Fragment(same=False)
                continue
            groups, links, n = zip(*records)
            links, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            n = sum(n)
            yield Fragment(groups=";".join(groups), links=links, times=times, n_a=n & 0xFFFFFFFF, n_b=n >> 32)

    def part(self, string: str, low: int, high: int) -> Fragment:
        """The tokens of a string after a blank that end in ``low < end <= high``, in bytes."""
        _, a, b, same = next(self.tokens([string]))
        if not same:
            return Fragment(same=False)
        ends_a, ends_b = (np.cumsum([size[i] for i in ids]) for size, ids in ((self.size_a, a), (self.size_b, b)))
        common = np.intersect1d(ends_a, ends_b)
        common = common[(common > low) & (common <= high)].tolist()
        marks = [0, *common] if low == 0 else common
        first, last = (marks[0], marks[-1]) if marks else (high, high)

        def between(ids: list[int], ends: np.ndarray, start: int, stop: int) -> list[int]:
            return ids[np.searchsorted(ends, start, "right"):np.searchsorted(ends, stop, "right")]

        groups, links = self.closed(between(a, ends_a, first, last), between(b, ends_b, first, last))
        return Fragment(True, bool(marks), between(a, ends_a, low, first), between(b, ends_b, low, first), groups,
                        *tally(np.array(links, np.int64), np.ones(len(links))),
                        between(a, ends_a, last, high), between(b, ends_b, last, high),
                        len(between(a, ends_a, low, high)), len(between(b, ends_b, low, high)))

    def range(self, text: str, low: int, high: int) -> Fragment:
        """The fragment of a range of bytes, given the text around it up to blanks.

        Counted from the blank before ``text``, the range starts within the first
        string between blanks and ends within the last.
        """
        strings = CUT.split(text)
        if len(strings) == 1:
            return self.part(text, low, high)
        before = len(text[:len(text) - len(strings[-1])].encode())
        inner = [next(self.whole([text[len(strings[0]) + 1:-len(strings[-1]) - 1]]))] if strings[2:] else []
        return reduce(self.join, [self.part(strings[0], low, 2 ** 62), *inner,
                                  self.part(strings[-1], 0, high - before)])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        both = {"same": left.same and right.same, "n_a": left.n_a + right.n_a, "n_b": left.n_b + right.n_b}
        if not left.ends:
            return right._replace(open_a=left.open_a + right.open_a, open_b=left.open_b + right.open_b, **both)
        if not right.ends:
            return left._replace(next_a=left.next_a + right.open_a, next_b=left.next_b + right.open_b, **both)
        seam, links = self.closed(left.next_a + right.open_a, left.next_b + right.open_b) if both["same"] else ("", [])
        tallied = tally(np.concatenate([left.links, right.links, np.array(links, np.int64)]),
                        np.concatenate([left.times, right.times, np.ones(len(links))]))
        return Fragment(both["same"], True, left.open_a, left.open_b,
                        ";".join(filter(None, (left.groups, seam, right.groups))), *tallied,
                        right.next_a, right.next_b, both["n_a"], both["n_b"])


def ranges_of(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """A long text's ranges of about ``size`` characters, as ``Aligner.range`` takes them.

    A border is left out where no blank is near, so that no string is encoded by many tasks.
    """
    borders = [(0, 0, 0)]  # where a range starts, the text before it starts and the one before that ends
    for at in range(size, len(text), size):
        after = CUT.search(text, at, at + size // 2)
        before = [m.start() for m in CUT.finditer(text, at - size // 2, at + 1)]
        if before and after:
            borders.append((at, before[-1], after.start()))
    borders.append((len(text), len(text), len(text)))
    for (start, before, _), (end, _, after) in zip(borders, borders[1:]):
        piece = text[before:after]
        blank = 0 if before else 1  # a document starts after a blank of its own
        yield (piece[1 - blank:], len(text[before:start].encode()) + (blank if start else 0),
               len(text[before:end].encode()) + blank)


def finished(fragments: list[Fragment]) -> list[pa.Array]:
    """Columns of COUNTS and LINKS for fragments of whole documents."""
    fragments = [f if f.same else Fragment() for f in fragments]
    ends = np.cumsum([0, *(len(f.links) for f in fragments)]).astype(np.int32)
    columns = [[f.n_a for f in fragments], [f.n_b for f in fragments],
               [f.groups.count(";") + bool(f.groups) for f in fragments],
               [int(f.times.sum()) for f in fragments]]
    return [*(pa.array(c, pa.int64()) for c in columns),
            pa.array([hashlib.sha256(f.groups.encode()).hexdigest() if f.groups else "" for f in fragments],
                     pa.string()),
            *(pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *(f[k] for f in fragments)]))
              for k in (5, 6))]


def align_documents(documents: DataFrame, byte_path: str, piece_path: str, range_size: int = 1 << 16) -> DataFrame:
    """Tokens, groups and links of each document (doc_id, text).

    ``links`` holds the distinct pairs of ids, as a's id times the size of b's
    vocabulary plus b's id, and ``times`` how often each is linked.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, {COUNTS}, {LINKS}"
    names = [c.split(" ")[0] for c in f"doc_id, {COUNTS}, {LINKS}".split(", ")]
    fields = list(Fragment._fields)

    def aligner() -> Aligner:
        return kept_in_worker(f"alignment {byte_path} {piece_path}", lambda: Aligner(byte_path, piece_path))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            part = np.cumsum([len(t) for t in texts]) // AT_ONCE
            for k in np.unique(part):
                rows = np.flatnonzero(part == k)
                full = [i for i in rows if texts[i]]
                found = dict(zip(full, aligner().whole([texts[i] for i in full])))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), *finished([found.get(i, Fragment()) for i in rows])],
                    names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [{**row, "part": k, "text": text, "low": low, "high": high}
                     for k, (text, low, high) in enumerate(ranges_of(row["text"], range_size))])

    def rows_of(batch: pa.RecordBatch, fragments: list[Fragment], parts: list[int]) -> pa.RecordBatch:
        kept = batch.select(["doc_id", "row"]).to_pylist()
        rows = [{**k, "part": p, **dict(zip(fields, f))} for k, p, f in zip(kept, parts, fragments)]
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            batch.schema.field("doc_id"), ("row", pa.int64()), ("part", pa.int64()), ("same", pa.bool_()),
            ("ends", pa.bool_()), ("open_a", pa.list_(pa.int64())), ("open_b", pa.list_(pa.int64())),
            ("groups", pa.string()), ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
            ("next_a", pa.list_(pa.int64())), ("next_b", pa.list_(pa.int64())), ("n_a", pa.int64()),
            ("n_b", pa.int64())]))

    def fragment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                text, low, high, part = (one[c][0].as_py() for c in ("text", "low", "high", "part"))
                yield rows_of(one, [aligner().range(text, low, high)], [part])

    def fragments_in(table: pa.Table) -> list[Fragment]:
        return [Fragment(**{**r, "links": np.array(r["links"], np.int64), "times": np.array(r["times"], np.int64)})
                for r in table.select(fields).to_pylist()]

    def fold(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        first = table.slice(0, 1).to_batches()[0]
        return pa.Table.from_batches([rows_of(first, [reduce(aligner().join, fragments_in(table))],
                                              [first["part"][0].as_py() // FAN_IN])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *finished(fragments_in(pa.Table.from_batches([batch])))], names=names)

    is_long = F.length(F.coalesce("text", F.lit(""))) > range_size
    rows = documents.select("doc_id", "text")
    # stored with its numbers, which so stay the same if a task is repeated
    long = stored(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "alignment")
    parts = math.ceil((long.agg(F.max(F.length("text"))).first()[0] or 0) / range_size)
    whole = rows.where(~is_long).mapInArrow(short, result)
    if not parts:
        return whole
    keys = f"doc_id {kind}, row bigint, part bigint"
    pieces = long.mapInArrow(cut, f"doc_id {kind}, text string, row bigint, part bigint, low bigint, high bigint")
    folded = pieces.repartition("row", "part").mapInArrow(fragment, f"{keys}, {FRAGMENT}")
    while parts > 1:
        folded = folded.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(fold, f"{keys}, {FRAGMENT}")
        parts = math.ceil(parts / FAN_IN)
    return whole.union(folded.mapInArrow(finish, result))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: link, count."""
    return (aligned.select(F.explode(F.arrays_zip("links", "times")).alias("x"))
            .groupBy(F.col("x.links").alias("link")).agg(F.sum("x.times").alias("count")))


def score_links(aligned: DataFrame, n_b: int, broadcast_links: int = 500_000) -> DataFrame:
    """Adds to aligned documents how well their links agree with the whole corpus.

    ``n_best`` counts links whose pair is the most frequent of its b id, ``count_sum``
    adds up the counts of all links.  The most frequent pairs, at most
    ``broadcast_links``, reach every task; documents with others are joined with them.
    """
    spark = aligned.sparkSession
    counts = stored(link_counts(aligned), "alignment")
    step = F.floor(F.log2("count") * 8)
    held, least = 0, 0
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # 512 rows at most
        held += r["count"]
        if held > broadcast_links:
            least = r["step"] + 1
            break
    best = np.zeros(n_b, np.int64)  # one entry per id of b
    for r in counts.groupBy((F.col("link") % n_b).alias("b")).agg(F.max("count").alias("most")).collect():
        best[r["b"]] = r["most"]
    frequent = counts.where(step >= least).orderBy("link").toArrow()
    shared = spark.sparkContext.broadcast(
        (frequent["link"].to_numpy(), frequent["count"].to_numpy(), best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            links = batch["links"].flatten().to_numpy()
            times = batch["times"].flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy())])
            place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            found = known[place] == links if len(known) else np.zeros(len(links), bool)
            counted = np.where(found, count[place], 0) if len(known) else np.zeros(len(links), np.int64)
            top = best[links % n_b]

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

            rare = np.flatnonzero(~found)
            at = np.concatenate([[0], np.cumsum(~found)])[ends].astype(np.int32)
            values = pa.StructArray.from_arrays(
                [pa.array(x[rare]) for x in (links, times, top)], names=["link", "times", "top"])
            columns = [c for c in batch.schema.names if c not in ("links", "times")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(per_row(times * (found & (counted == top)))),
                 pa.array(per_row(times * counted)), pa.ListArray.from_arrays(at, values)],
                names=[*columns, "n_best", "count_sum", "rare"])

    kept = [f for f in aligned.schema if f.name not in ("links", "times")]
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    scored = stored(rows.mapInArrow(score, ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "row bigint", "n_best bigint",
         "count_sum bigint", "rare array<struct<link: bigint, times: bigint, top: bigint>>"])), "alignment")
    names = [f.name for f in kept]
    rest = (scored.where(F.size("rare") > 0).select("*", F.inline("rare")).join(counts, "link")
            .groupBy("row", *names, "n_best", "count_sum")
            .agg(F.sum(F.when(F.col("count") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("count")).alias("more")))
    return scored.where(F.size("rare") == 0).select(*names, "n_best", "count_sum").union(rest.select(
        *names, F.col("n_best") + F.col("more_best"), F.col("count_sum") + F.col("more")))


def corpus_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of both vocabularies align in every corpus document."""
    from sentencepiece import SentencePieceProcessor

    piece_path = piece_model(tokenizer_dir)
    byte_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = corpus_table(spark, data_dir, "documents", "doc_id", "text")
    aligned = stored(align_documents(documents, byte_path, piece_path), "alignment")
    return score_links(aligned, SentencePieceProcessor(model_file=piece_path).get_piece_size()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
