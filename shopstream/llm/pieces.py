"""SentencePiece encoding and decoding over a relational lattice.

The vocabulary file of a byte-pair SentencePiece model becomes a table of
pieces.  To encode words, Spark explodes each word into its substrings of up to
the longest piece's length, joins them with the piece table, gathers the
matches of a word as the edges of a lattice and folds over them in order of
their ends, keeping the best way to reach each position.

Byte-pair models do not add up scores: they apply merges strictly by rank, equal
ones from left to right.  So a way through the lattice is scored by the sorted
ranks and places of all merges that build its pieces, and the smallest such list
wins; more merges win over fewer.  That gives the ids the library gives.

Words repeat, so the corpus' most frequent words are encoded that way once and
broadcast, a table of bounded size.  A task looks its words up there and folds
the lattice of a rarer word itself.  There it uses that the best way to a place is
the only one whose neighbouring pieces merging leaves apart, and remembers which
pairs of pieces those are.  No text is shuffled.

No piece joins a letter with a following blank, digit or sign, so texts are cut
there first.  Strings beyond ``LONG`` characters without a cut are merged pair
by pair, in time in proportion to their length.

Odd input: a null or empty text has no pieces and decodes to an empty text;
characters without a piece become their bytes; the character U+2581, which the
model uses for blanks, decodes to a blank; repeated rows are encoded one by one.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table
from shopstream.session import stored

BLANK = "▁"
CHUNKS = rf"{BLANK}*\p{{L}}+|{BLANK}*[^{BLANK}\p{{L}}]+|{BLANK}+"
LONG = 64
NO_MORE = 2 ** 31 - 1
MOST_PAIRS = 1_000_000  # remembered pairs of pieces; beyond, a task starts anew


def merge_pairs(text: str, ranks: dict[str, int]) -> tuple[list[str], list[tuple[int, int]]]:
    """Merge neighbours by rank, the leftmost first; returns the pieces and (rank, place) applied."""
    parts, after = list(text), list(range(1, len(text) + 1))
    before, applied = list(range(-1, len(text) - 1)), []
    queue: list[tuple[int, int, str]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < len(parts) and (rank := ranks.get(parts[i] + parts[j])) is not None:
            heapq.heappush(queue, (rank, i, parts[i] + parts[j]))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    while queue:
        rank, i, joined = heapq.heappop(queue)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
            continue
        applied.append((rank, i))
        parts[i], parts[j], after[i] = joined, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [p for p in parts if p], applied


class PieceTable:
    """Pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.ids: dict[str, int] = {}
        self.output = [b""] * model.get_piece_size()
        self.byte_ids = [0] * 256
        score = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.output[i], self.byte_ids[int(piece[1:-1], 16)] = bytes([int(piece[1:-1], 16)]), i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], score[piece] = i, model.get_score(i)
                self.output[i] = piece.replace(BLANK, " ").encode()
        places = {s: n for n, s in enumerate(sorted(set(score.values()), reverse=True))}
        self.ranks = {p: places[s] for p, s in score.items() if len(p) > 1}
        self.longest = max(map(len, self.ids))
        self.merges: dict[str, tuple[int, ...]] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        for piece in self.ids:
            parts, applied = merge_pairs(piece, self.ranks)
            if len(parts) == 1:  # a piece that merges cannot build is never used
                self.merges[piece] = tuple(sorted(rank * LONG + place for rank, place in applied))

        # every beginning of a piece, and whether it is a piece itself
        self.begins = {p[:n]: p[:n] in self.merges for p in self.merges for n in range(1, len(p) + 1)}

    def fallback(self, character: str) -> list[int]:
        """Ids of the bytes of a character that has no piece."""
        return [self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass")]

    def encode(self, word: str) -> list[int]:
        """Ids of one word: the best way through its lattice."""
        ids = self.ids
        if len(word) > LONG:
            return [i for p in merge_pairs(word, self.ranks)[0]
                    for i in ([ids[p]] if p in ids else self.fallback(p))]
        begins, pairs, size = self.begins, self.neighbours, len(word)
        last: list[str | None] = [""] + [None] * size  # last piece of the way to each place
        origin = [0] * (size + 1)
        for start in range(size):
            left = last[start]
            if left is None:  # a character without a piece, which joins with nothing
                left, last[start], origin[start] = "", "", start - 1
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                whole = begins.get(piece)
                if whole is None:
                    break
                if whole and last[end] is None:
                    apart = not left or pairs.get((left, piece))
                    if apart is None:
                        apart = self.stay_apart(left, piece)
                    if apart:
                        last[end], origin[end] = piece, start
        if last[size] is None:
            last[size], origin[size] = "", size - 1
        out, end = [], size
        while end:
            out.append([ids[last[end]]] if last[end] else self.fallback(word[end - 1]))
            end = origin[end]
        return [i for part in reversed(out) for i in part]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are."""
        if len(self.neighbours) >= MOST_PAIRS:
            self.neighbours.clear()
        apart = merge_pairs(left + right, self.ranks)[0] == [left, right]
        self.neighbours[left, right] = apart
        return apart

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the blank put before it."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


class Remembered(dict):
    """Results of a function by its text, short texts remembered up to a bounded number."""

    def __init__(self, make: Callable[[str], bytes], most: int = 300_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, text: str) -> bytes:
        result = self.make(text)
        if len(text) <= LONG:
            if len(self) >= self.most:
                self.clear()
            self[text] = result
        return result


def encode_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """Encode distinct words (``word``, at most LONG characters) over their lattices: word, ids."""
    spark = words.sparkSession
    pieces = spark.createDataFrame(
        [(p, table.ids[p], list(m)) for p, m in table.merges.items()],
        "piece string, id int, merges array<int>")
    parts = (words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
             .select("word", "start", F.explode(F.sequence(F.lit(1), F.least(
                 F.lit(table.longest), F.length("word") - F.col("start") + 1))).alias("size"))
             .withColumn("piece", F.substring("word", F.col("start"), F.col("size"))))
    # the piece table has as many rows as the vocabulary, whatever the corpus
    byte_ids = F.array(*map(F.lit, table.byte_ids))
    spelled = F.transform(F.sequence(F.lit(1), F.octet_length("piece")), lambda k: F.get(
        byte_ids, F.conv(F.substring(F.hex("piece"), 2 * k - 1, F.lit(2)), 16, 10).cast("int")))
    edges = (parts.join(F.broadcast(pieces), "piece", "left")
             .where(F.col("id").isNotNull() | (F.col("size") == 1))
             .select("word", F.struct(
                 (F.col("start") + F.col("size") - 1).alias("end"), "size",
                 F.coalesce(F.transform("merges", lambda m: m + F.col("start") - 1),
                            F.array().cast("array<int>")).alias("merges"),
                 F.when(F.col("id").isNotNull(), F.array("id")).otherwise(spelled).alias("ids"))
                 .alias("edge")))
    lattices = edges.groupBy("word").agg(F.array_sort(F.collect_list("edge")).alias("edges"))

    def way(score, size, ids):
        return F.struct(score.alias("score"), size.alias("size"), ids.alias("ids"))

    nothing = way(F.array(F.lit(NO_MORE)), F.lit(0), F.array().cast("array<int>"))

    def step(ways, edge):
        origin = F.get(ways, edge["end"] - edge["size"])
        new = way(F.array_sort(F.concat(origin["score"], edge["merges"])), edge["size"],
                  F.concat(origin["ids"], edge["ids"]))
        # edges come by end, so the last way kept is the best so far to this end
        return F.when(F.size(ways) == edge["end"], F.concat(ways, F.array(new))).otherwise(
            F.concat(F.slice(ways, 1, edge["end"]), F.array(F.least(new, F.get(ways, edge["end"])))))

    return lattices.select("word", F.aggregate(
        "edges", F.array(nothing), step, lambda ways: F.element_at(ways, -1)["ids"]).alias("ids"))


def frequent_words(documents: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the most frequent words of all documents, as the model cuts them."""
    # parts between blanks are counted first, so only distinct ones are cut into words
    parts = (documents.select(F.explode(F.split("text", " ")).alias("part"))
             .groupBy("part").agg(F.count(F.lit(1)).alias("n")))
    words = parts.select("n", F.explode(F.regexp_extract_all(
        F.concat(F.lit(BLANK), "part"), F.lit(CHUNKS), F.lit(0))).alias("word"))
    counted = stored(words.where(F.length("word") <= LONG).groupBy("word")
                     .agg(F.sum("n").alias("n")), "pieces")
    # how many words occur n times: one row per distinct n, from the most frequent down
    total, least = 0, 1
    for n, size in sorted(map(tuple, counted.groupBy("n").count().collect()), reverse=True):
        total += size
        if total > most:
            least = n + 1
            break
    return counted.where(F.col("n") >= least).select("word")


def encode_documents(documents: DataFrame, model_path: str, broadcast_words: int = 300_000
                     ) -> DataFrame:
    """Piece ids of each document (doc_id, text) and whether they decode to its text."""
    spark = documents.sparkSession
    table = PieceTable(model_path)
    known = {r["word"]: np.array(r["ids"], np.int32).tobytes() for r in
             encode_words(frequent_words(documents, broadcast_words), table).toLocalIterator()}
    shared = spark.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        known, cut = shared.value, regex.compile(CHUNKS).findall
        folded = Remembered(lambda word: np.array(table.encode(word), np.int32).tobytes())

        def spell(marked: str) -> bytes:
            return b"".join([known.get(word) or folded[word] for word in cut(marked)])

        spelled = Remembered(lambda part: spell(BLANK + part))
        for batch in batches:
            rows, same = [], []
            for text in batch["text"].to_pylist():
                text = text or ""
                if not text:
                    ids = b""
                elif "  " in text or text[0] == " " or BLANK in text:  # pieces may span blanks
                    ids = spell(BLANK + text.replace(" ", BLANK))
                else:
                    ids = b"".join(map(spelled.__getitem__, text.split(" ")))
                rows.append(np.frombuffer(ids, np.int32))
                same.append(table.decode(rows[-1].tolist()) == text)
            ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], ids, pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
                names=["doc_id", "ids", "n_pieces", "round_trip"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_pieces bigint, round_trip boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Texts of encoded documents (doc_id, ids): doc_id, text."""
    table = PieceTable(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [table.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def piece_model(folder: str | None = None) -> str:
    """The byte-pair SentencePiece file of a tokenizer folder (by default TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def corpus_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every corpus document."""
    return encode_documents(corpus_table(spark, data_dir, "documents", "doc_id", "text"),
                            piece_model(tokenizer_dir))
