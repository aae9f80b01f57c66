"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair merging has a property that makes it a left-to-right task: whatever
follows, a prefix of a word has exactly one last token, and a token can be it
only if merging leaves it apart from the last token of the prefix before it.
So an Aho-Corasick automaton lists, for every place of a word, the vocabulary's
tokens that end there, and the one that stays apart from the token before it is
stored.  Following these back from the word's end gives its ids.  The time grows
with the length of a word, however long it is.

Two neighbours stay apart unless some merge joins their touching parts before
either part is merged into its own token.  Answers are remembered, as are the
ids of strings between blanks, since words repeat.

The vocabulary file's own normaliser and splitting rules are kept: word ends,
lower case, white space dropped, and special tokens found in the raw text.

Odd input: a null or empty text, or one of white space alone, has no ids and
decodes to an empty text; repeated rows are encoded one by one; an empty table
gives no rows; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.corpus import corpus_table, kept_in_worker

NEVER = 2 ** 31
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")  # the file's rule, for ASCII
BETWEEN_WORDS = "\0"
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NOT_BLANK = re.compile("[\x1c-\x1f]")  # Python's split() takes these for blanks as well


class PairsApart(dict):
    """Whether merging leaves two tokens side by side, worked out once per pair."""

    def __init__(self, merges: dict[tuple[int, int], int], parts: dict[int, tuple[int, int]],
                 size: int):
        super().__init__()
        self.merges, self.parts, self.size = merges, parts, size
        self.edges: tuple[dict, dict] = {}, {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts a token has at one side, each with the merge that ends it."""
        known = self.edges[side]
        if token not in known:
            parts, at, until = [], token, NEVER
            while True:
                parts.append((at, until))
                if at not in self.parts:
                    break
                until = self.merges[self.parts[at]]
                at = self.parts[at][side]
            known[token] = parts
        return known[token]

    def joined_by(self, left: int, right: int) -> Iterator[tuple[int, int]]:
        """Touching parts that a merge would join; of equal merges the left one goes first."""
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in self.edge(right, 0):
                rank = self.merges.get((a, b), NEVER)
                if rank < a_ends and rank <= b_ends and rank != NEVER:
                    yield a, b

    def __missing__(self, pair: int) -> bool:
        apart = next(self.joined_by(*divmod(pair, self.size)), None) is None
        self[pair] = apart
        return apart


class PrefixEncoder:
    """Encodes and decodes with a byte-pair vocabulary file whose words have an end mark."""

    def __init__(self, tokenizer_path: str, remembered: int = 500_000):
        import ahocorasick
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        model = json.loads(self.tokenizer.to_str())["model"]
        ids, mark = model["vocab"], model["end_of_word_suffix"]
        merges, parts = {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            merges[ids[a], ids[b]] = rank
            parts.setdefault(ids[a + b], (ids[a], ids[b]))
        self.names = {i: name for name, i in ids.items()}
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.names |= {i: content for content, i in special.items()}
        self.special = special
        self.find_special = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else "(?!)")
        self.n_ids = max(self.names) + 1
        self.apart = PairsApart(merges, parts, self.n_ids)

        # each symbol, with and without the end mark, is one character of the automaton
        single = [name for name, i in ids.items() if i not in parts]
        self.inner = {ord(name): 256 + ids[name] for name in single if len(name) == 1}
        self.final = {name[0]: chr(256 + ids[name]) for name in single if name[1:] == mark}
        self.automaton = ahocorasick.Automaton()
        self.length = [1] * self.n_ids
        spelled = {ids[name]: chr(256 + ids[name]) for name in single}
        for token, (a, b) in sorted(parts.items(), key=lambda x: merges[x[1]]):
            # a token that merging never builds, even from its own text, is never used
            if a in spelled and b in spelled and all(x == (a, b) for x in self.apart.joined_by(a, b)):
                spelled[token] = spelled[a] + spelled[b]
        for token, text in spelled.items():
            self.length[token] = len(text)
            self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()
        self.seen: dict[str, bytes] = {}
        self.remembered = remembered

    def _words(self, chunk: str) -> list[str]:
        """Words of a string without blanks, as the vocabulary's symbols."""
        if chunk.isascii() and chunk.isprintable():
            return PLAIN_WORD.findall(chunk.lower())
        text = self.tokenizer.normalizer.normalize_str(chunk)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, by the last token of every prefix."""
        text = BETWEEN_WORDS + BETWEEN_WORDS.join(
            [w[:-1].translate(self.inner) + self.final[w[-1]] for w in words])
        last: list[int | None] = [None] * len(text)
        apart, n_ids, length = self.apart, self.n_ids, self.length
        for end, (token, size) in self.automaton.iter(text):
            if last[end] is None:
                before = last[end - size]
                if before is None or apart[before * n_ids + token]:
                    last[end] = token
        found, end = [], 0
        for word in words:
            end += len(word) + 1
            at, ids = end - 1, []
            while (token := last[at]) is not None:
                ids.append(token)
                at -= length[token]
            ids.reverse()
            found.append(ids)
        return found

    def _learn(self, chunks: set[str]) -> None:
        """Encode strings without blanks that were not seen before."""
        if len(self.apart) > 4 * self.remembered:
            self.apart.clear()
        cut = {c: [p for p in self.find_special.split(c) if p] if "<" in c else [c] for c in chunks}
        words = {c: [w for p in parts for w in ([p] if p in self.special else self._words(p))]
                 for c, parts in cut.items()}
        new = list({w for c in words.values() for w in c if w not in self.special})
        ids = dict(zip(new, self.encode_words(new))) if new else {}
        ids |= {s: [i] for s, i in self.special.items()}
        for chunk, held in words.items():
            self.seen[chunk] = np.array([i for w in held for i in ids[w]], "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        chunks = [BLANKS.split(t) if NOT_BLANK.search(t) else t.split() for t in (t or "" for t in texts)]
        needed = set().union(*chunks)
        new = needed - self.seen.keys()
        if len(self.seen) + len(new) > self.remembered:
            self.seen.clear()
            new = needed
        if new:
            self._learn(new)
        return [b"".join(map(self.seen.__getitem__, text)) for text in chunks]

    def decode(self, ids: bytes) -> str:
        """The tokens of some ids with blanks between them, as the file states no other rule."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of each document (doc_id, text): doc_id, ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"prefixes {tokenizer_path}", lambda: PrefixEncoder(tokenizer_path))
        for batch in batches:
            found = encoder.encode(batch["text"].to_pylist())
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.ListArray.from_arrays(ends.astype(np.int32),
                                           np.frombuffer(b"".join(found), "<u4").astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts of encoded documents (doc_id, ids): doc_id, text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"prefixes {tokenizer_path}", lambda: PrefixEncoder(tokenizer_path))
        for batch in batches:
            texts = [encoder.decode(np.array(ids or [], "<u4").tobytes()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to.

    Both are taken where the ids are made, so no ids are moved or stored.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"prefixes {tokenizer_path}", lambda: PrefixEncoder(tokenizer_path))
        for batch in batches:
            found = encoder.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(ids) // 4 for ids in found], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids in found], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in found],
                         pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def corpus_word_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of every corpus document's tokens and decoded text."""
    return token_digests(corpus_table(spark, data_dir, "documents", "doc_id", "text"),
                         os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
