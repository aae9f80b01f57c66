"""Token alignment against a plain reading of its rules."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopstream.llm import alignment
from shopstream.llm.pieces import piece_model

SCHEMA = "doc_id bigint, text string, links int, row string"
PARTS = ["the", " ", " ", " ", "ing", "é", "漢字", "😀", "\n", "\t", "  ", "\x1c", "\x00", "\xa0", "<|endoftext|>", "<s>",
         "12", "345", "...", "walking", "ß", "<0x41>", "'s", "Extra", "ordinary"]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), piece_model()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # made-up strings, with every kind of white space and some that one model does not give back
    rng = random.Random(2)
    odd = ["".join(rng.choices(PARTS, k=rng.randrange(1, 80))) for _ in range(400)]
    return [None, "", " ", "\n ", "a▁b", "x" * 3000, "漢字" * 900, odd[0], odd[0], *odd]


def _plain(paths, texts) -> list[tuple]:
    """Tokens, groups and links from whole texts and sets of bytes."""
    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    byte = alignment.byte_of_character()
    rows, linked = [], []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        spans, data = [], []
        for ids, raw in ((a.ids, [bytes(byte[c] for c in t) for t in a.tokens]),
                         (b_model.encode(text or ""), [
                             bytes([int(p[3:-1], 16)]) if b_model.is_byte(b_model.piece_to_id(p))
                             else p.replace("▁", " ").encode()
                             for p in b_model.encode(text or "", out_type=str)])):
            at, held = 0, []
            for i, r in zip(ids, raw):
                held.append((i, at, at + len(r)))
                at += len(r)
            spans.append(held)
            data.append(b"".join(raw))
        if not text or data != [b" " + text.encode()] * 2:
            rows.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in held if low <= s and e <= high) for held in spans)
                  for low, high in zip([0, *ends], ends)]
        linked.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        rows.append((len(spans[0]), len(spans[1]), len(groups), len(linked[-1]),
                     hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(x for held in linked for x in held)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(n, best.get(j, 0))
    return [(*row[:4], sum(count[x] == best[x[1]] for x in held), sum(count[x] for x in held), row[4])
            for row, held in zip(rows, linked)]


@pytest.mark.parametrize("range_size, broadcast_links", [(1 << 16, 500_000), (40, 20), (150, 0)])
def test_equals_the_plain_reading(spark, paths, texts, range_size, broadcast_links):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    aligned = alignment.stored(alignment.align_documents(documents, *paths, range_size), "alignment-test")
    got = alignment.score_links(aligned, 32_000, broadcast_links).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert len(got) == len(texts)
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in got} == dict(enumerate(_plain(paths, texts)))


def test_fragments_join_in_any_order(paths):
    aligner = alignment.Aligner(*paths)
    rng = random.Random(4)
    text = " ".join("".join(rng.choices(["extra", "ordin", "ary", "é", "12", "-"], k=4)) for _ in range(200))
    parts = [aligner.range(*r) for r in alignment.ranges_of(text, 60)]
    assert len(parts) > 30 and any(p.next_a or p.next_b for p in parts[:-1])

    def facts(f):
        return f.groups, f.links.tolist(), f.times.tolist(), f.n_a, f.n_b
    whole = facts(next(aligner.whole([text])))
    assert facts(reduce(aligner.join, parts)) == whole
    assert facts(reduce(lambda right, left: aligner.join(left, right), reversed(parts))) == whole
    while len(parts) > 1:
        k = rng.randrange(len(parts) - 1)
        parts[k:k + 2] = [aligner.join(*parts[k:k + 2])]
    assert facts(parts[0]) == whole


def test_no_rows_and_repeated_ids(spark, paths):
    nothing = alignment.align_documents(spark.createDataFrame([], SCHEMA), *paths)
    assert alignment.score_links(nothing, 32_000).isEmpty()
    rows = spark.createDataFrame([(None, "one two " * 9, 1, ""), (1, "one two " * 9, 1, ""), (1, "six", 1, "")], SCHEMA)
    got = alignment.align_documents(rows, *paths, range_size=30).collect()
    assert sorted((str(r["doc_id"]), r["n_groups"] > 5) for r in got) == [("1", False), ("1", True), ("None", True)]
