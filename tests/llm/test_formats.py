"""Chat formatting, sharding, web archives and pieces: exact round trips on odd rows."""

from __future__ import annotations

import os
import random
import string

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stowage.llm import chat_format, sentence_pieces, sharding, warc
from stowage.session import work_dir


def test_chats_come_back_unchanged(spark):
    # Turns made up for the test; some imitate the template's control strings.
    rows = [(1, 0, "user", "a<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "\\<|\\|<"),
            (2, 1, "assistant", None), (2, 0, "sys\ntem\\n", "x"), (3, None, None, ""), (4, 0, "user", "b"),
            (4, 0, "user", "b"), (4, 1, "assistant", "é😂" * 1000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    chats = chat_format.format_chats(turns.withColumn("segments", F.lit(1)))
    got = {r.conv_id: r for r in chats.select(
        "conv_id", "valid_order", chat_format.learned_text(F.col("segments")).alias("learned"),
        chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("turns")).collect()}
    for conv_id in (1, 2, 3, 4):
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0))
        assert [(t.role, t.text) for t in got[conv_id].turns] == [(r[2] or "", r[3] or "") for r in own]
        assert got[conv_id].learned == "".join(r[3] or "" for r in own if r[2] == "assistant")
    assert [got[k].valid_order for k in (1, 2, 3, 4)] == [True, False, False, False]


def test_turn_order(spark):
    orders = {"user assistant": True, "system user assistant user assistant": True, "system assistant": False,
              "user user assistant": False, "user": False, "assistant": False, "tool": False}
    rows = spark.createDataFrame([(k, k.split()) for k in orders], "name string, roles array<string>")
    assert {r[0]: r[1] for r in rows.select("name", chat_format.turn_order(F.col("roles"))).collect()} == orders


def test_shards_hold_every_row_once(spark):
    rows = [(k, None if k % 9 == 0 else "t" * (k % 50), 7) for k in range(997)] + [(5, "same", 7)] * 20
    records = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.shuffle_into_shards(records, 5, seed=3, bucket_bytes=2000).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r[0], r[1] or "") for r in rows)
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(5)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    again = sharding.shuffle_into_shards(records.repartition(3), 5, seed=3, bucket_bytes=2000).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in got}
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert sum(a < b for a, b in zip(order, order[1:], strict=False)) / len(order) == pytest.approx(0.5, abs=0.08)


def test_no_records_no_shards(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shuffle_into_shards(empty, 4).count() == 0


def test_archives_return_every_payload(spark):
    long = "é😂a" * 50_000
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\n", None), (4, "", ""), (5, "u", "x" * 999),
             (6, "u", "x" * 999), (7, "u", "y" * 1000), (8, "u", "y" * 1000), (9, "u", "\r\n\r\nWARC/1.1\r\n0\r\n\r\n")]
    path = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages) and all(r.complete for r in got.values())
    assert {k: r.payload_bytes for k, r in got.items()} == {k: len((html or "").encode()) for k, _, html in pages}
    assert {k: r.refers_to for k, r in got.items() if r.refers_to} == {1: "urn:page:2", 7: "urn:page:8"}
    assert got[1].payload_digest == got[2].payload_digest != got[3].payload_digest


def test_a_missing_segment_is_told():
    records = warc.page_records("urn:page:1", "u", "a" * 200_000, "d", None, "2025-01-15T00:00:00Z")
    parsed = list(warc.parse_records("\r\n\r\n".join([*records, ""]).encode()))
    blocks = [block for _, block in parsed]
    total = int(parsed[-1][0]["warc-segment-total-length"])
    about = warc.describe(parsed[0][0])
    assert len(blocks) == 4 and warc.read_payload(about, b"".join(blocks), total)[4:] [0] == 200_000
    assert warc.read_payload(about, b"".join(blocks[:-1]), total)[-1] is False
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"zz\r\n") is None


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


def test_pieces_are_those_of_the_models_encoder(spark, model_path):
    rng = random.Random(4)
    letters = string.ascii_letters * 3 + string.digits + string.punctuation + "  \n\t éßñ字😂①"
    texts = ["", None, " ", "\n", "  a  b \n c  ", "x" * 5000, "the other " * 3000, "abc" * 30 + " d"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(1, 120))) for _ in range(150)]
    documents = spark.createDataFrame([(k * 1000, t, k) for k, t in enumerate(texts)], "doc_id long, text string, word int")
    pieces = sentence_pieces.Pieces.load(model_path)
    got = {r.doc_id // 1000: r for r in sentence_pieces.decode(sentence_pieces.encode(documents, pieces), pieces).collect()}
    own = SentencePieceProcessor(model_file=model_path)
    for k, text in enumerate(texts):
        assert got[k].pieces == own.encode(text or ""), repr(text)
        assert got[k].text == (text or "")


def test_viterbi_finds_the_best_path(spark):
    scores = {" ": -2.0, "a": -2.5, "b": -2.0, "ab": -3.0, " a": -3.1, "ba": -2.2, "aba": -6.0, " ab": -7.0}
    pieces = sentence_pieces.Pieces(b"", scores, {p: k for k, p in enumerate(scores)}, unigram=True)

    def best(word: str) -> float:
        return 0.0 if not word else max(scores.get(word[:k], -17.0 if k == 1 else -1e9) + best(word[k:])
                                        for k in range(1, len(word) + 1))

    words = [" ab", " aba", " abab", " bab", " xab", "b", " aabbaab"]
    found = sentence_pieces.segment_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()
    assert len(found) == len(words)
    for word, cuts in found:
        places = [k for k in range(len(word) + 1) if cuts >> k & 1]
        total = sum(scores.get(word[a:b], -17.0) for a, b in zip(places, places[1:], strict=False))
        assert places[0] == 0 and places[-1] == len(word) and total == pytest.approx(best(word))


def test_pieces_are_decoded_without_python_processes(spark, model_path):
    pieces = sentence_pieces.Pieces.load(model_path)
    own = SentencePieceProcessor(model_proto=pieces.model)
    texts = ["", " a  b", "naïve 😀\u0001 \n x", None]
    rows = [(n, None if text is None else own.encode(text)) for n, text in enumerate(texts)]
    # A made-up row that ends within a character.
    rows.append((len(texts), [own.piece_to_id("<0xF0>")]))
    decoded = sentence_pieces.decode(spark.createDataFrame(rows, "doc_id long, pieces array<int>"), pieces)
    assert "Python" not in decoded._jdf.queryExecution().executedPlan().toString()
    assert [r.text for r in decoded.orderBy("doc_id").collect()] == [*texts, "\ufffd"]
