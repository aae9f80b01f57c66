"""Each corpus operator against a plain version of its rule, on small made-up rows.

The rows include nulls, empty and very long texts, ties, repeated rows and extra
columns whose names clash with those the operators use.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import re
import time
import uuid
import zlib

import numpy as np
import pytest

from shopstream.llm import (
    decontaminate,
    main_text,
    near_duplicates,
    pieces,
    pii,
    quality,
    repeats,
    sharding,
    token_records,
    warc,
)
from shopstream.llm.corpus import shared_uri

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, found int"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and river stone walks über Haus quiet light Émile 7th".split())
                    + rng.choice(["", "", "", ",", ".\n"]) + str(rng.randrange(40) or "")
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = _prose(1, 120)
    words = base.split()
    return {
        0: base, 1: base, 2: " ".join(words[:60] + ["changed"] + words[61:]), 3: " ".join(words[:70]),
        4: None, 5: "", 6: " \n\t ", 7: "one", 8: _prose(2, 6000), 9: "same line\n" * 30, 10: "a" * 5000,
        11: "x " + base, 12: _prose(3, 40) + " mail me@example.org or +1 (555) 555-0100 " + _prose(4, 30),
        13: None, 14: "4111 1111 1111 1111 at 10.0.0.1, not 999.1.1.1", 15: _prose(2, 6000)[500:9000],
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", 1) for i, t in texts.items()],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(documents, texts, nothing):
    def plain(text):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(hit))
    short = {i: t for i, t in texts.items() if len(t or "") < 9000}
    got = {r[0]: tuple(r[1:6]) for r in quality.quality_verdicts(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert len(got) == len(texts)
    assert {i: got[i] for i in short} == {i: plain(t) for i, t in short.items()}
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns and {0, 1} <= {r["doc_id"] for r in kept.collect()}
    assert quality.keep_good(nothing).isEmpty()


def test_near_duplicates(documents, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates.duplicate_groups(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    left = near_duplicates.drop_near_duplicates(documents)
    assert left.columns == documents.columns and left.count() == len(set(group.values()))
    assert near_duplicates.duplicate_groups(nothing).isEmpty()


def test_edited_copies_without_their_original(spark):
    # made-up words; most copies are linked only through other copies
    rng = random.Random(5)
    sets, rows = [], []
    for i in range(300):
        words = [f"w{k}" for k in range(134)]
        for k in rng.sample(range(134), 3):
            words[k] = f"x{rng.randrange(10 ** 9)}"
        rows.append((i, " ".join(words)))
        sets.append({tuple(words[k:k + 5]) for k in range(130)})
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a] | sets[b])) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_groups(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("per_table", [200_000, 20])
def test_benchmark_passages(spark, documents, texts, nothing, per_table):
    words = decontaminate.words_of
    items = {"long": " ".join(texts[0].split()[10:40]), "short": "Quiet, LIGHT", "none": "?!", "null": None}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    runs = {i: [words(t)[k:k + 13] for k in range(max(len(words(t)) - 12, 1))] for i, t in items.items()
            if words(t)}
    got = {r["doc_id"]: r for r in decontaminate.find_benchmark(
        documents, bench, strings_per_table=per_table).collect()}
    assert len(got) == len(texts)
    for i, t in texts.items():
        w, hit, seen = words(t), set(), set()
        for item, strings in runs.items():
            for s in strings:
                for k in range(len(w) - len(s) + 1):
                    if w[k:k + len(s)] == s:
                        hit.update(range(k, k + len(s)))
                        seen.add(item)
        assert {j for h in got[i]["hits"] for j in range(h["start"], h["end"])} == hit
        assert got[i]["items"] == sorted(seen) and got[i]["n_words"] == len(w)
    clean = decontaminate.drop_contaminated(documents, nothing.selectExpr("doc_id AS item_id", "text"))
    assert clean.count() == len(texts) and clean.columns == documents.columns


def test_repeated_bytes(documents, texts, nothing):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        hit = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                hit.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        want[i] = (len(data), len(hit), bytes(b for k, b in enumerate(data) if k not in hit))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"]))
           for r in repeats.remove_repeats(documents).collect()}
    assert got == want
    assert repeats.remove_repeats(nothing).isEmpty()


def test_footer_between_different_texts(spark, monkeypatch):
    # made-up documents: one footer with different letters around it in each
    rng, footer = random.Random(6), "".join(random.Random(7).choices("abcdefgh ", k=110))
    texts = [rng.randbytes(40).hex() + footer + rng.randbytes(40).hex() for _ in range(21_500)]
    sorted_together = []
    plain = repeats.repeat_ends
    monkeypatch.setattr(repeats, "repeat_ends", lambda cut: sorted_together.append(cut) or plain(cut))
    got = {r["doc_id"]: [tuple(x) for x in r["removed"]] for r in repeats.remove_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    want, seen = {}, set()
    for i, t in enumerate(texts):
        hits = [k for k in range(len(t) - 99) if t[k:k + 100] in seen]
        seen.update(t[k:k + 100] for k in range(len(t) - 99))
        want[i] = [(hits[0], hits[-1] + 100)] if hits else []
    assert got == want
    assert all(cut.groupBy("anchor").count().where("count > 20000").isEmpty() for cut in sorted_together)


def test_maximal_repeats_list_all_occurrences():
    text = b"xabcabcyabc"
    rows = np.zeros((len(text), 12), np.uint8)
    for i in range(len(text)):
        rows[i, :len(text) - i] = np.frombuffer(text[i:], np.uint8)
    before = np.array([-1, *text[:-1]])
    found = {(r.length, tuple(sorted(r.suffixes))) for r in repeats.maximal_repeats(
        rows, len(text) - np.arange(len(text)), before, 2)}
    assert found == {(3, (1, 4, 8))}


def test_personal_data(spark, documents, texts, nothing):
    found = {r["doc_id"]: r for r in pii.find_pii(documents).collect()}
    assert [s["kind"] for s in found[12]["base"]] == [0, 3]
    assert [s["kind"] for s in found[14]["base"]] == [1, 2]
    assert not any(found[i]["base"] or found[i]["added"] for i in texts if i not in (12, 14))
    clean = {r["doc_id"]: r for r in pii.redact(documents).collect()}
    assert " mail [EMAIL] or [PHONE] " in clean[12]["text"] and clean[4]["text"] is None
    assert clean[14]["text"] == "[CARD] at [IP], not 999.1.1.1"
    assert all(clean[i]["n_chars"] == len(t or "") or i in (12, 14) for i, t in texts.items())
    assert pii.redact(documents).columns == documents.columns and pii.redact(nothing).isEmpty()
    # made-up numbers: the last one lacks its country code but stands in the same context
    rows = [(i, f"call me at +1 555 010 00{i}0 today") for i in range(4)] + [(4, "Call me at 555-0100-99 now")]
    spans = {r["doc_id"]: r["added"] for r in pii.find_pii(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(s["start"], s["end"]) for s in spans[4]] == [(11, 22)] and not spans[0]


def test_pieces_equal_the_library(spark, documents, texts, nothing):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces.piece_model())
    encoded = pieces.encode_documents(documents, pieces.piece_model(), broadcast_words=50)
    got = {r["doc_id"]: (r["ids"], r["round_trip"]) for r in encoded.collect()}
    assert got == {i: (model.encode(t or ""), True) for i, t in texts.items()}
    back = {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, pieces.piece_model()).collect()}
    assert back == {i: t or "" for i, t in texts.items()}
    assert pieces.encode_documents(nothing, pieces.piece_model()).isEmpty()


def test_token_records_round_trip(documents, texts, scratch, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    files = token_records.write_token_records(documents, path, f"file://{scratch}/{uuid.uuid4().hex}")
    got = {r["doc_id"]: r for r in token_records.read_token_records(files).collect()}
    for i, t in sorted(texts.items()):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert (got[i]["start"], got[i]["ids"]) == (start, ids)
        assert got[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = token_records.write_token_records(nothing, path, f"file://{scratch}/{uuid.uuid4().hex}")
    assert token_records.read_token_records(empty).isEmpty()


def test_token_records_cut_few_texts_into_words_at_a_time():
    import tracemalloc

    encoder = token_records.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["some words " * 100] * 5000
    tracemalloc.start()
    try:
        encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_token_records_encode_a_word_once_whatever_is_beside_it():
    encoder = token_records.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode([f"a {word}{sign} b" for word in ("apple", "pear", "plum") for sign in ".,;:!?)*$%"]
                   + [f"a {word}\n{word} b" for word in ("apple", "pear", "plum")])
    assert len(encoder.seen) < 20


def test_token_records_equal_the_library_on_odd_texts():
    import itertools

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_records.WordEncoder(path, remembered=50)
    pieces_of_text = ["a", "don't", "'s", ".", "\n", " ", "\t", "\x0b", "\x85", "\u00a0", "é", "7", "_",
                      "<|endoftext|>", token_records.FIRST]
    texts = ["".join(t) for n in range(5) for t in itertools.product(pieces_of_text, repeat=n)][::3]
    wanted = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(i, encoder.kind).tolist() for i in encoder.encode(texts)] == [e.ids for e in wanted]


def test_checksums_of_any_length():
    def plain(data):
        crc = 0xFFFFFFFF
        for b in data:
            crc ^= b
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF
    data = [os.urandom(n) for n in (0, 2, 8, 4094, 4096, 4098, 12_300)]
    assert token_records.Crc32c().of(data).tolist() == [plain(d) for d in data]


def test_shards(documents, texts, nothing):
    rows = sharding.document_shards(documents, shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r["slot"])
        assert r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode())
    assert all(sorted(s) == list(range(4)) for s in shards.values()) and len(shards) == 4
    assert sharding.document_shards(nothing).isEmpty()


def test_groups_that_fit_a_shard_stay_whole(spark):
    sizes = [50, 45, 40, 30, 30, 20, 20, 13, 5, 4, 3, 2]
    texts = [f"copy {g}" for g, n in enumerate(sizes) for _ in range(n)]
    texts += [f"single {i}" for i in range(400 - len(texts))]
    rows = sharding.document_shards(spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"), shards=8).collect()
    held, where = {}, {}
    for r in rows:
        held[r["shard"]] = held.get(r["shard"], 0) + 1
        where.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert held == dict.fromkeys(range(8), 50)
    assert all(len(s) == 1 for s in where.values())


def test_web_archives(spark, scratch):
    pages = {1: "<p>a</p>", 2: "<p>b</p>" * 3000, 3: "<p>a</p>", 4: None, 5: "", 6: "WARC/1.1\r\n\r\né"}
    df = spark.createDataFrame([(i, f"http://x/{i} z", h) for i, h in pages.items()],
                               "page_id bigint, url string, html string").repartition(2)
    folder = f"file://{scratch}/{uuid.uuid4().hex}"
    files = warc.normalise_archives(warc.archive_pages(df, f"{folder}/a", max_bytes=5000), f"{folder}/b")
    got = {r["page_id"]: r for r in warc.read_archives(files).collect()}
    refers = {1: 3, 4: 5}
    for i, h in pages.items():
        assert got[i]["refers_to"] == refers.get(i) and got[i]["payload_bytes"] == len((h or "").encode())
        assert got[i]["html"] == (None if i in refers else h or "")
    assert warc.archive_pages(df.where("false"), f"{folder}/c").isEmpty()


def test_a_cut_archive_is_an_error():
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = pack.compress(warc.page_record(1, "http://x/", "text" * 99, None, "2024-03-01T00:00:00Z")) + pack.flush()
    assert warc.normalise(io.BytesIO(data), io.BytesIO(), io.BytesIO()) == 1
    with pytest.raises(EOFError):
        warc.normalise(io.BytesIO(data[:-20]), io.BytesIO(), io.BytesIO())


def test_main_text_on_held_out_pages(spark):
    def page(i: int, more: str = "") -> str:
        return (f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=x>"
                f"Home</a><li><a>News {i}</a></ul></nav><article><h1>Title {i}</h1><p>First &amp; <b>second\n line."
                f"<br><p>{_prose(i, 30)}</p>{more}</article><div class='comments'><p>Reader {i}: nice.</p></div>"
                f"<footer>&copy; x</footer></body>")
    rows = [(i, "u", page(i)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    model = main_text.train(pages.where("page_id < 40"))
    odd = spark.createDataFrame([(90, None, None), (91, "u", ""), (92, "u", "<p")], pages.schema)
    got = {r["page_id"]: r["text"] for r in main_text.extract(
        pages.where("page_id >= 40").union(odd), model).collect()}
    for i in range(40, 60):
        assert got[i] == f"Title {i}\n\nFirst & second line.\n\n{' '.join(_prose(i, 30).split())}"
    assert got[90] == got[91] == ""

    # pages that mark no article, repeated and null ids, a clashing column, and an empty table
    unmarked = spark.createDataFrame([(i, "u", page(i).replace("article>", "div>"), "x") for i in (50, 50, None)],
                                     "page_id bigint, url string, html string, text string")
    texts = [r["text"] for r in main_text.extract(unmarked, model).collect()]
    assert sorted(texts) == sorted([got[50], got[50], *(r["text"] for r in main_text.extract(
        unmarked.where("page_id IS NULL"), model).collect())])
    assert all(t.startswith("Title") and "Reader" not in t and "Home" not in t for t in texts)
    assert main_text.train(pages.where("false")) is None and main_text.extract(pages.where("false"), None).isEmpty()


def test_deeply_nested_page():
    blocks = main_text.leaf_blocks("<div class=story><b>x</i>" * 30_000 + "</div>y")
    assert len(blocks) == 30_001 and blocks[-1].names == {"story"} and blocks[-1].tags == {"div"}


def test_digests_name_spans_by_kind(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, "10.0.0.1 a@b.co")], "doc_id bigint, text string").write.parquet(
        f"{folder}/documents.parquet")
    row = pii.corpus_pii(spark, folder).first()
    assert row["spans"] == "email:9:15,ip:0:8" and (row["n_email"], row["n_ip"]) == (1, 1)
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_overlapping_finds_leave_nothing_behind(spark):
    # a made-up number that runs into a made-up address
    rows = [(1, "call +1.415.555.0100.jane@example.org or x"), (2, "10.0.0.1 a@example.org")]
    clean = {r["doc_id"]: r["text"] for r in pii.redact(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert clean == {1: "call [PHONE] or x", 2: "[IP] [EMAIL]"}


def test_many_numbers_in_one_text():
    text = " ".join(f"5550100{i:05}" for i in range(40_000))
    start = time.process_time()
    pii.mentions(text)
    assert time.process_time() - start < 30  # comparing all finds with each other takes minutes


def test_files_follow_the_default_file_system(spark):
    hadoop = spark._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    hadoop.set("fs.defaultFS", "hdfs://names:8020")
    try:
        assert shared_uri(spark, "/shared/x") == "hdfs://names:8020/shared/x"
        assert shared_uri(spark, "s3a://bucket/x") == "s3a://bucket/x"
    finally:
        hadoop.set("fs.defaultFS", before or "file:///")
    assert shared_uri(spark, "/shared/x") == "file:///shared/x"


def test_every_record_has_its_mandatory_fields():
    pages = [(1, "http://x/1", "<p>a</p>", None), (2, None, None, None), (3, "u", "<p>a</p>", 1)]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    plain = b"".join(warc.page_record(*p, "2024-03-01T00:00:00Z") for p in pages)
    twice = plain.replace(b"WARC-Date", b"WARC-Concurrent-To: <urn:a>\r\nWARC-Concurrent-To: <urn:b>\r\nWARC-Date")
    out = io.BytesIO()
    assert warc.normalise(io.BytesIO(pack.compress(twice) + pack.flush()), out, io.BytesIO()) == 3
    assert gzip.decompress(out.getvalue()) == twice  # repeated fields included
    for (_, _, html, refers), (fields, _, _) in zip(pages, warc.read_records(io.BytesIO(out.getvalue()))):
        assert fields["warc-date"] == "2024-03-01T00:00:00Z" and fields["warc-record-id"].startswith("<urn:")
        assert fields["warc-type"] == ("response" if refers is None else "revisit")
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert fields["warc-payload-digest"] == f"sha1:{digest}" and int(fields["content-length"]) > 0
