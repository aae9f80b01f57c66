"""Prefix-wise byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm import prefix_bpe

SCHEMA = "doc_id bigint, text string, ids int, lang string"
PARTS = ["a", "aa", "b", "ab", " ", "'s", "'", "1", "23", "é", "É", "é", "Σ", "ß", "漢字", "😀",
         "\x1c", "\x00", "\x85", "　", "\n", "<|endoftext|>", "<|startoftext|>", "<|", "the", "ing",
         "İ", "</w>", "."]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # made-up strings, among them long ones without a blank and every kind of white space
    rng = random.Random(1)
    odd = ["".join(rng.choices(PARTS, k=rng.randrange(1, 60))) for _ in range(2000)]
    plain = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    return [None, "", " \n\t", "a" * 5000, "ab" * 3000, "!" * 4000, odd[0], *odd,
            *("".join(plain[i:i + 50]) for i in range(0, len(plain), 50))]


def test_ids_and_text_equal_the_library(spark, path, texts):
    library = Tokenizer.from_file(path)
    documents = spark.createDataFrame([(i, t, 1, "en") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoded = prefix_bpe.encode_documents(documents, path)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == dict(enumerate(want))
    back = [library.decode(ids, skip_special_tokens=False) for ids in want]
    decoded = prefix_bpe.decode_documents(encoded, path).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == dict(enumerate(back))
    got = {r["doc_id"]: tuple(r)[1:] for r in prefix_bpe.token_digests(documents, path).collect()}
    assert got == {i: (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(back[i].encode()).hexdigest()) for i, ids in enumerate(want)}


def test_forgetting_words_changes_nothing(path, texts):
    few = prefix_bpe.PrefixEncoder(path, remembered=50)
    many = prefix_bpe.PrefixEncoder(path)
    assert [few.encode(texts[i:i + 9]) for i in range(0, 300, 9)] == [
        many.encode(texts[i:i + 9]) for i in range(0, 300, 9)]


def test_repeated_null_ids_and_no_rows(spark, path):
    rows = [(1, "same", 1, ""), (1, "same", 1, ""), (None, "other", 1, "")]
    got = prefix_bpe.token_digests(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in got) == [("1", 1), ("1", 1), ("None", 1)]
    assert prefix_bpe.token_digests(spark.createDataFrame([], SCHEMA), path).isEmpty()
