"""Repeated passages: remove text that occurs earlier in the corpus, byte by byte.

A byte is removed when it lies in a string of 100 bytes that also starts
earlier, in a document with a smaller id or further up in the same one.

Suffixes of all documents cannot be sorted in one place, so text that can
match is brought together first:

1. Each 100-byte window has an anchor, the 32-byte string in it with the
   smallest hash.  Equal windows have equal anchors at equal places.  Windows in
   a row that share an anchor form one context, about 36 windows long.
2. Contexts whose anchor occurs once are unique and go no further.  Of contexts
   with equal text the first stays; all windows of the others are repeated.
   This settles the inside of every long repeat without moving its text.
3. What is left are the ends of repeats: different contexts around one
   anchor.  Their suffixes are sorted into an array with the lengths of common
   prefixes; a scan with a stack visits its tree of common-prefix intervals
   from the leaves up.  An interval whose occurrences differ in the byte before
   them, so that it cannot be extended to the left, is a maximal repeat and is
   reported with all its occurrences.
4. A footer with other text around it in every document gives one anchor more
   contexts than a task can hold.  Their windows are hashed one by one instead,
   and all but the first of equal windows are repeated.

Odd input: a null or empty text has no bytes; texts of under 100 bytes have no
repeats; very long texts are read in pieces that overlap; rows that share an id
count as one document's text when deciding what is earlier; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table
from shopstream.llm.near_duplicates import mix
from shopstream.session import stored

LENGTH = 100                 # shortest repeat, in bytes
ANCHOR = 32                  # bytes of an anchor
SPAN = LENGTH - ANCHOR + 1   # anchor places in a window
PIECE = 1 << 20              # window starts handled at once
CROWD = 20_000               # most contexts of an anchor sorted in one task, of up to 2 KB each

_RANDOM = np.random.default_rng(20240302)


class RollingHash:
    """Hashes of any substring of a text from sums over its prefixes."""

    def __init__(self, factor: int):
        self.letters = _RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64)
        size = PIECE + 2 * LENGTH
        self.up, self.down = (np.cumprod(np.concatenate([
            np.ones(1, np.uint64), np.full(size, f, np.uint64)])) for f in
            (factor, pow(factor, -1, 2 ** 64)))

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[:len(data)], out=sums[1:])
        return sums

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start])


_ANCHORS, _CONTENTS = RollingHash(0x9E3779B97F4A7C15), RollingHash(0xD1342543DE82EF95)


class Contexts(NamedTuple):
    """Contexts of a text: anchor and content hash, first window, windows, anchor's place."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    place: np.ndarray


def contexts(data: np.ndarray) -> Iterator[Contexts]:
    """Cut the windows of a text (UTF-8 bytes) into contexts, piece by piece."""
    for offset in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
        part = data[offset:offset + PIECE + LENGTH - 1]
        n = len(part) - ANCHOR + 1
        at = np.arange(n)
        hashes = _ANCHORS.of(_ANCHORS.prefixes(part), at, at + ANCHOR)
        # the place in the low bits makes the leftmost of equal strings the smallest
        low = np.uint64(PIECE * 2 - 1)
        keys = np.full(-(-n // SPAN) * SPAN, np.iinfo(np.uint64).max, np.uint64)
        keys[:n] = (hashes & ~low) | at.astype(np.uint64)
        blocks = keys.reshape(-1, SPAN)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(back[:n - SPAN + 1], ahead[SPAN - 1:n]) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.concatenate([first[1:], [len(anchor)]])
        anchor = anchor[first]
        yield Contexts(hashes[anchor], _CONTENTS.of(_CONTENTS.prefixes(part), first,
                                                    end - 1 + LENGTH),
                       first + offset, end - first, anchor - first)


class Repeat(NamedTuple):
    """A maximal repeat: its length and the suffixes at which it occurs."""

    length: int
    suffixes: np.ndarray


def maximal_repeats(suffixes: np.ndarray, sizes: np.ndarray, before: np.ndarray,
                    min_length: int = LENGTH) -> Iterator[Repeat]:
    """Maximal repeats among suffixes, each with all its occurrences.

    ``suffixes`` has a suffix per row, padded with zeros; ``sizes`` their
    lengths and ``before`` the byte before each, or -1 - i where suffix i has none.
    """
    width = suffixes.shape[1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    rows, size = suffixes[order], sizes[order]
    same = rows[1:] == rows[:-1]
    common = np.where(same.all(axis=1), width, same.argmin(axis=1))
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    common[common < min_length] = 0
    # suffixes without a long enough neighbour are in no interval
    ends = np.flatnonzero(np.concatenate([[True], common == 0, [True]]))
    left, mixed = before[order].tolist(), None
    for lo, hi in zip(ends[:-1], ends[1:]):
        if hi - lo < 2:
            continue
        stack: list[list] = []
        for i, depth in enumerate([*common[lo:hi - 1].tolist(), 0], int(lo)):
            start, byte = i, left[i]
            while stack and stack[-1][0] > depth:
                length, start, seen = stack.pop()
                byte = seen if seen == byte else mixed
                if byte is mixed:
                    yield Repeat(length, order[start:i + 1])
            if stack and stack[-1][0] == depth:
                if stack[-1][2] != byte:
                    stack[-1][2] = mixed
            elif depth:
                stack.append([depth, start, byte])


def _scan(documents: DataFrame) -> DataFrame:
    """The contexts of all documents (doc_id, text)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                for c in contexts(data):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(c.anchor.view(np.int64)), pa.array(c.content.view(np.int64)),
                        pa.array([doc] * len(c.start), pa.int64()), pa.array(c.start),
                        pa.array(c.windows * 128 + c.place, pa.int32())],
                        names=["anchor", "content", "doc_id", "start", "shape"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        read, "anchor bigint, content bigint, doc_id bigint, start bigint, shape int")


def _packed(documents: DataFrame) -> DataFrame:
    """doc_id and text (UTF-8, compressed for the shuffle, null as empty) with its size in bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                 pa.array(map(len, texts), pa.int64())], names=["doc_id", "packed", "n_bytes"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pack, "doc_id bigint, packed binary, n_bytes bigint")


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch of packed documents."""
    codec = pa.Codec("zstd")
    return [codec.decompress(p, n, asbytes=True) if n else b"" for p, n in
            zip(batch["packed"].to_pylist(), batch["n_bytes"].to_pylist())]


def _cut(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of the ``wanted`` contexts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, data, parts in zip(batch["doc_id"].to_pylist(), _texts(batch),
                                        batch["parts"].to_pylist()):
                out += [(p["anchor"], doc, p["start"], p["shape"],
                         data[p["start"]:p["start"] + p["shape"] // 128 + LENGTH - 1])
                        for p in parts]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else
                [pa.array([], k) for k in kinds],
                names=["anchor", "doc_id", "start", "shape", "bytes"])

    parts = wanted.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "shape")).alias("parts"))
    return (_packed(documents).where("n_bytes > 0").join(parts.hint("merge"), "doc_id")
            .select("doc_id", "packed", "n_bytes", "parts")
            .mapInArrow(read, "anchor bigint, doc_id bigint, start bigint, shape int, bytes binary"))


def merged_spans(spans: list[np.ndarray]) -> np.ndarray:
    """Join the overlapping spans (row number, start, end) of each row."""
    if not spans:
        return np.empty((0, 3), np.int64)
    row, start, end = np.concatenate(spans).T
    far = int(end.max()) + 1                  # puts rows one after the other on one line
    order = np.lexsort((start, row))
    start, end = start[order] + row[order] * far, end[order] + row[order] * far
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    last = np.concatenate([first[1:], [len(start)]]) - 1
    row = start[first] // far
    return np.stack([row, start[first] - row * far, reach[last] - row * far], axis=1)


def _later_occurrences(rows: list[tuple]) -> Iterator[np.ndarray]:
    """Spans (row number, start, end) of repeats among contexts that share anchors.

    Suffixes match only at equal distances from their anchor, so they are
    sorted by anchor and distance first and handled in bounded batches.
    """
    shape = np.array([r[3] for r in rows])
    windows, place = shape // 128, shape % 128
    starts = np.array([r[2] for r in rows])
    data = np.frombuffer(b"".join(r[4] for r in rows) + bytes(2 * LENGTH), np.uint8)
    sizes = np.array([len(r[4]) for r in rows])
    at = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    group = np.unique([r[0] for r in rows], return_inverse=True)[1]
    doc_rank = np.argsort(np.lexsort((starts, [-1 if r[1] is None else r[1] for r in rows])))
    row = np.repeat(np.arange(len(rows)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    block = group[row] * 128 + place[row] - step
    order = np.argsort(block, kind="stable")
    row, step, block = row[order], step[order], block[order]
    cuts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
    width = 4 + LENGTH + SPAN
    lo = 0
    while lo < len(cuts) - 1:
        hi = max(lo + 1, int(np.searchsorted(cuts, cuts[lo] + 60_000, side="right")) - 1)
        r, s = row[cuts[lo]:cuts[hi]], step[cuts[lo]:cuts[hi]]
        head = np.repeat(np.arange(1, hi - lo + 1), np.diff(cuts[lo:hi + 1]))
        left = windows[r] - s + LENGTH - 1
        text = np.zeros((len(r), width), np.uint8)
        text[:, :4] = head.astype(">u4").view(np.uint8).reshape(-1, 4)
        tail = np.lib.stride_tricks.sliding_window_view(data, width - 4)[at[r] + s]
        text[:, 4:] = np.where(np.arange(width - 4) < left[:, None], tail, 0)
        # a context's first suffix counts as extended by nothing: the window before it has
        # another anchor, so its repeats end where that anchor's context does
        before = np.where(s > 0, data[at[r] + s - 1].astype(np.int64), -1 - np.arange(len(r)))
        for length, found in maximal_repeats(text, left + 4, before, LENGTH + 4):
            where, shift = r[found], s[found]
            later = np.arange(len(found)) != np.argmin(doc_rank[where])
            begin = starts[where] + shift
            yield np.stack([where, begin, begin + length - 4], axis=1)[later]
        lo = hi


def repeat_ends(cut: DataFrame) -> DataFrame:
    """Repeated spans (doc_id, start, end) among different contexts of equal anchors."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[tuple]) -> pa.RecordBatch:
            found = merged_spans(list(_later_occurrences(rows)))
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array([rows[i][1] for i in found[:, 0]], pa.int64()),
                "start": pa.array(found[:, 1]), "end": pa.array(found[:, 2])})

        rows: list[tuple] = []
        for batch in batches:
            for r in zip(*(batch[c].to_pylist() for c in
                           ("anchor", "doc_id", "start", "shape", "bytes"))):
                if len(rows) >= 2_000 and r[0] != rows[-1][0]:
                    yield spans(rows)
                    rows = []
                rows.append(r)
        if rows:
            yield spans(rows)

    return (cut.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(read, "doc_id bigint, start bigint, end bigint"))


def repeated_windows(cut: DataFrame) -> DataFrame:
    """Repeated windows (doc_id, start, end) among contexts, however many share an anchor."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a context has at most SPAN windows, so these texts together are shorter than a piece
            for part in (batch.slice(i, 5_000) for i in range(0, batch.num_rows, 5_000)):
                texts = part["bytes"].to_pylist()
                sizes = np.array([len(t) for t in texts])
                windows = sizes - LENGTH + 1
                row = np.repeat(np.arange(len(texts)), windows)
                step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = (np.cumsum(sizes) - sizes)[row] + step
                sums = _CONTENTS.prefixes(np.frombuffer(b"".join(texts), np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [part["anchor"].take(pa.array(row)),
                     pa.array(_CONTENTS.of(sums, at, at + LENGTH).view(np.int64)),
                     part["doc_id"].take(pa.array(row)),
                     pa.array(part["start"].to_numpy()[row] + step)],
                    names=["anchor", "window", "doc_id", "start"])

    windows = cut.select("anchor", "doc_id", "start", "bytes").mapInArrow(
        read, "anchor bigint, window bigint, doc_id bigint, start bigint")
    first = (windows.groupBy("anchor", "window")
             .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return (windows.join(first, ["anchor", "window"])
            .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                     & (F.col("start") == F.col("first.start"))))
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of bytes (doc_id, start, end) that repeat earlier text; spans may overlap."""
    scanned = _scan(documents)
    again = scanned.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(scanned.join(again, "anchor", "left_semi"), "repeats")
    first = stored(shared.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "start", "shape")).alias("first")), "repeats")
    copies = (shared.join(first, ["anchor", "content"])
              .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                       & (F.col("start") == F.col("first.start"))))
              .select("doc_id", "start", (F.col("start") + F.floor(F.col("shape") / 128)
                                          + (LENGTH - 1)).alias("end")))
    several = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    open_ends = first.join(several, "anchor", "left_semi").select("anchor", "first.*")
    ends = _cut(documents, open_ends)
    crowded = several.where(F.col("n") > CROWD).select("anchor")
    if crowded.isEmpty():
        return copies.unionByName(repeat_ends(ends))
    ends, crowded = stored(ends, "repeats"), stored(crowded, "repeats")
    return (copies.unionByName(repeat_ends(ends.join(crowded, "anchor", "left_anti")))
            .unionByName(repeated_windows(ends.join(crowded, "anchor", "left_semi"))))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Each document (doc_id, text) without its repeated bytes.

    Returns doc_id, n_bytes, n_removed, removed (the maximal runs as start
    and end) and kept (the bytes that stay).
    """
    spans = (repeated_spans(documents).groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for data, parts in zip(_texts(batch), batch["spans"].to_pylist()):
                runs: list[list[int]] = []
                for p in parts or []:
                    if runs and p["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], p["end"])
                    else:
                        runs.append([p["start"], p["end"]])
                edges = [0, *(x for r in runs for x in r), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array([sum(r["end"] - r["start"] for r in x) for x in removed], pa.int64()),
                 pa.array(removed, pa.list_(run)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    spans = spans.withColumnRenamed("doc_id", "of")
    both = _packed(documents).join(spans.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return both.select("doc_id", "packed", "n_bytes", "spans").mapInArrow(
        read, "doc_id bigint, n_bytes bigint, n_removed bigint, "
              "removed array<struct<start:bigint,end:bigint>>, kept binary")


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats earlier text in every corpus document, and a digest of what stays."""
    df = remove_repeats(corpus_table(spark, data_dir, "documents", "doc_id", "text"))
    return df.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"),
                     F.sha2("kept", 256).alias("kept_sha256"))
