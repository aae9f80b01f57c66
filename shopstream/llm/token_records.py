"""Token ids as length-delimited binary records with a separate offset index.

A record file holds one record per document, in TFRecord framing: the
payload's length as an unsigned 64-bit integer, a masked CRC-32C of those
eight bytes, the payload (the token ids as unsigned integers of 16 bits, or of 32
if the vocabulary needs them, an end id last), and a masked CRC-32C of the
payload; all little-endian.  Beside each
file lies an index with one fixed-size entry per record (doc_id, offset and
number of ids), so a training job can read records in any order.

Documents are dealt to files by ranges of doc_id and sorted within a file, so
the files, read in order, hold the corpus in ascending doc_id order.  A task
writes its file under a name of its own attempt and reports it; files of
failed attempts are never listed.  The tokenizer never joins a blank with what
is before it, so a worker encodes each different word once and remembers its ids.

Odd input: a null or empty text gives a record with the end id alone; a null
doc_id sorts first; repeated rows give a record each; an empty table gives no
record.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table, kept_in_worker, shared_uri
from shopstream.session import checkpoint_root, fresh_dir, stored

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("null_id", "<i8"), ("offset", "<i8"), ("n_ids", "<i8")])

_CASTAGNOLI = 0x82F63B78  # reflected CRC-32C polynomial
FILE_BYTES = 256 << 20    # most text that goes into one file, about
FIRST = "\ufdd0"          # marks a word without a blank before it, as a text's first
# GPT-2's rule also parts a letter from a sign, and a single line break from both sides: fewer different words
CUTS = ((r"(\p{L})([!-&(-/:-@\[-`{-~])", rf"\1 {FIRST}\2"),
        (r"([\p{L}\p{N}!-~])\n([\p{L}\p{N}!-~])", f"\\1 {FIRST}\n {FIRST}\\2"))
PART_CHARS = 1 << 20      # text cut into words at a time, about
JOINED = 500              # words encoded as one text
_LANE = 2048              # 16-bit units checked side by side


def _advance(crc: np.ndarray, bits: int) -> np.ndarray:
    """The checksum state after ``bits`` more zero bits."""
    for _ in range(bits):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(_CASTAGNOLI), crc >> 1)
    return crc


class Crc32c:
    """CRC-32C of many payloads of whole 16-bit units at once.

    Payloads are cut into lanes of equal length (a shorter one first), all
    lanes advance side by side, and their checksums are joined in order.
    """

    def __init__(self):
        self.unit = _advance(np.arange(1 << 16, dtype=np.uint32), 16)
        # what a lane's worth of zeros makes of each half of a state
        bits = _advance(np.uint32(1) << np.arange(32, dtype=np.uint32), 16 * _LANE)
        value = np.arange(1 << 16)
        self.low, self.high = (np.bitwise_xor.reduce(
            [np.where(value >> i & 1, bits[i + half], 0) for i in range(16)]).astype(np.uint32)
            for half in (0, 16))

    def of(self, payloads: list[bytes]) -> np.ndarray:
        units = np.array([len(p) // 2 for p in payloads], np.int64)
        lanes = np.maximum(-(-units // _LANE), 1)
        data = np.frombuffer(b"".join(payloads) + bytes(2), np.uint16)
        first = np.cumsum(lanes) - lanes                  # a payload's first lane
        sizes = np.full(lanes.sum(), _LANE)
        sizes[first] = units - (lanes - 1) * _LANE
        starts = np.cumsum(sizes) - sizes
        crc = np.zeros(len(sizes), np.uint32)
        crc[first] = 0xFFFFFFFF
        order = np.argsort(-sizes, kind="stable")
        starts, crc, falling = starts[order], crc[order], -sizes[order]
        for k in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(falling, -k, side="left"))
            crc[:n] = (crc[:n] >> 16) ^ self.unit[(crc[:n] ^ data[starts[:n] + k]) & 0xFFFF]
        done = np.empty_like(crc)
        done[order] = crc
        out = done[first]
        for k in range(1, int(lanes.max(initial=0))):
            more = np.flatnonzero(lanes > k)
            out[more] = self.low[out[more] & 0xFFFF] ^ self.high[out[more] >> 16] ^ done[first[more] + k]
        return ~out


def masked(crc: np.ndarray) -> np.ndarray:
    """The rotated and shifted form in which records store a checksum."""
    return (((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)).astype(np.uint32)


class WordEncoder:
    """Encodes texts with a byte-level tokenizer file, remembering words."""

    def __init__(self, tokenizer_path: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.apart = [FIRST, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        with open(tokenizer_path, encoding="utf-8") as f:
            rule = json.load(f).get("pre_tokenizer") or {}
        self.finer = rule.get("type") == "ByteLevel" and rule.get("use_regex", True)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.blank = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids that start with a blank
        self.blank[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.seen: dict[str, bytes] = {}
        self.remembered = remembered

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word after a blank; words have no blanks inside or at their ends.

        Many words are encoded as one text, as a call and a result for each take
        longer than the encoding.  A word's ids start where a token has a blank.
        """
        found = []
        for at in range(0, len(words), JOINED):
            part = [" " + w for w in words[at:at + JOINED]]
            ids = np.array(self.tokenizer.encode_batch_fast(
                ["".join(part)], add_special_tokens=False)[0].ids, self.kind)
            starts = np.flatnonzero(self.blank[ids])
            if len(starts) == len(part):
                data = ids.tobytes()
                ends = [*(starts * self.kind.itemsize).tolist(), len(data)]
                found += [data[a:b] for a, b in zip(ends, ends[1:])]
            else:  # the tokenizer changes or drops blanks
                found += self._encode(part)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian integers."""
        found, first, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            # words take several times their text's memory, so only some texts are cut into words at a time
            if size >= PART_CHARS or i == len(texts) - 1:
                found += self._encode_part(texts[first:i + 1])
                first, size = i + 1, 0
        return found

    def _encode_part(self, texts: list[str]) -> list[bytes]:
        # added tokens are cut out before anything else, so texts with one are encoded as a whole
        marked = pa.array([FIRST if any(a in t for a in self.apart) else FIRST + t for t in texts],
                          pa.large_string())
        if self.finer:
            for pattern, parted in CUTS:
                marked = pc.replace_substring_regex(marked, pattern, parted)
        cut = pc.split_pattern(marked, " ")
        words = cut.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        used, last = words.indices.to_numpy(), np.cumsum(pc.list_value_length(cut).to_numpy())
        known = np.frombuffer(b"".join(ids), self.kind)
        lengths = np.array(list(map(len, ids))) // self.kind.itemsize
        # each word's ids are copied from where they stand in ``known`` to where they stand in the texts
        sizes = lengths[used]
        ends = np.cumsum(sizes)
        moved = (np.cumsum(lengths) - lengths)[used] - (ends - sizes)
        data = known[np.repeat(moved, sizes) + np.arange(ends[-1])].tobytes()
        bounds = [0, *(ends[last - 1] * self.kind.itemsize).tolist()]
        found = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        # texts with a word that has no ids of its own are encoded as a whole
        odd = np.unique(np.searchsorted(last, np.flatnonzero(sizes == 0), side="right")).tolist()
        for i, whole in zip(odd, self._encode([texts[i] for i in odd])):
            found[i] = whole
        return found

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Token ids of each word; none where they depend on what is beside the word."""
        found = list(map(self.seen.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        # blanks in a row are split by what follows them
        made = {w: b"" for w in new if not w or w == FIRST or w.strip() != w and w != FIRST + "\n"}
        first = [w for w in new if w[:1] == FIRST and w not in made]
        later = [w for w in new if w[:1] != FIRST and w not in made]
        made.update(zip(first, self._encode([w[1:] for w in first])))
        made.update(zip(later, self._encode_words(later)))
        found = [made[w] if ids is None else ids for w, ids in zip(words, found)]
        if len(self.seen) + len(new) > self.remembered:
            self.seen = dict(zip(words, found))
        else:
            self.seen.update(made)
        return found


def write_token_records(documents: DataFrame, tokenizer_path: str, folder: str,
                        end_id: int = 0, files: int | None = None) -> DataFrame:
    """Write ``documents`` (doc_id, text) as record files; returns the list of files.

    Columns: part (order of the file), path (its index is ``path`` + ".index"),
    n_records, n_ids and id_bytes (size of an id).  ``folder`` must be on storage all executors share.
    """
    spark = documents.sparkSession
    if not files:
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES))
    docs = (documents.select(F.col("doc_id").cast("bigint"), "text")
            .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batch = next(batches, None)
        if batch is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, name = TaskContext.get().partitionId(), f"ids-{uuid.uuid4().hex}.tfrecord"
        encoder = kept_in_worker(f"words {tokenizer_path}", lambda: WordEncoder(tokenizer_path))
        crc, index, offset, total = kept_in_worker("crc32c", Crc32c), [], 0, 0
        end, size = np.array([end_id], encoder.kind).tobytes(), encoder.kind.itemsize
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            while batch is not None:
                payloads = [ids + end for ids in encoder.encode([t or "" for t in batch["text"].to_pylist()])]
                heads = [len(p).to_bytes(8, "little") for p in payloads]
                head_crc, body_crc = masked(crc.of(heads)), masked(crc.of(payloads))
                for doc, p, h, a, b in zip(batch["doc_id"].to_pylist(), payloads, heads,
                                           head_crc, body_crc):
                    out.write(b"".join((h, a.tobytes(), p, b.tobytes())))
                    index.append((doc or 0, doc is None, offset, len(p) // size))
                    offset += len(p) + 16
                    total += len(p) // size
                batch = next(batches, None)
        with store.open_output_stream(f"{root}/{name}.index", compression=None) as out:
            out.write(np.array(index, dtype=INDEX_ENTRY).tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"],
                                          "n_records": [len(index)], "n_ids": [total],
                                          "id_bytes": [size]})

    return stored(docs.mapInArrow(write, "part bigint, path string, n_records bigint, n_ids bigint, "
                                         "id_bytes bigint"), "token-files")


def read_token_records(files: DataFrame, ids: bool = True) -> DataFrame:
    """Read record files back: doc_id, start, n_tokens, ids_crc32 and the ids.

    ``start`` counts the ids of all records before this one.  Both checksums
    of each record are compared; a damaged file raises an error.
    """
    # one row per file, so the running sum is small however large the corpus
    rows = sorted((r["part"], r["path"], r["n_ids"], r["id_bytes"]) for r in files.collect())
    before, placed = 0, []
    for _, path, n, size in rows:
        placed.append((path, before, size))
        before += n
    spark = files.sparkSession
    listed = spark.createDataFrame(placed, "path string, before bigint, id_bytes bigint")
    listed = listed.repartition(max(1, len(placed)), "path")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = kept_in_worker("crc32c", Crc32c)
        for batch in batches:
            for path, start, size in zip(*(batch[c].to_pylist() for c in
                                           ("path", "before", "id_bytes"))):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(f"{name}.index", compression=None) as f:
                    index = np.frombuffer(f.read(), dtype=INDEX_ENTRY)
                with store.open_input_stream(name, compression=None) as f:
                    for at in range(0, len(index), 1000):
                        part = index[at:at + 1000]
                        heads, payloads, sums = [], [], []
                        for n in part["n_ids"]:
                            record = f.read(int(n) * size + 16)
                            heads.append(record[:8])
                            payloads.append(record[12:-4])
                            sums.append((record[8:12], record[-4:]))
                        stated = np.frombuffer(b"".join(a + b for a, b in sums), "<u4")
                        if ((masked(crc.of(heads)) != stated[::2]).any()
                                or (masked(crc.of(payloads)) != stated[1::2]).any()):
                            raise ValueError(f"damaged record in {path}")
                        counts = part["n_ids"]
                        starts = start + np.concatenate([[0], np.cumsum(counts)])
                        start = int(starts[-1])
                        found = [np.frombuffer(p, f"<u{size}").astype("<u4") for p in payloads]
                        columns = [pa.array(part["doc_id"], mask=part["null_id"] == 1),
                                   pa.array(starts[:-1]), pa.array(counts),
                                   pa.array([zlib.crc32(i) for i in found], pa.int64())]
                        if ids:
                            columns.append(pa.array(
                                [i.astype(np.int64) for i in found], pa.list_(pa.int64())))
                        yield pa.RecordBatch.from_arrays(columns, names=names)

    return listed.mapInArrow(read, schema + ", ids array<bigint>" * ids)


def corpus_token_records(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids as record files and read them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = shared_uri(spark, fresh_dir(f"{checkpoint_root(spark)}/shopstream/token-records"))
    files = write_token_records(corpus_table(spark, data_dir, "documents", "doc_id", "text"),
                                tokenizer, folder)
    return read_token_records(files, ids=False)
