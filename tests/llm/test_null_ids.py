"""Rows without an id pass through every operator that reads ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stowage.llm import decontamination, near_duplicates, sentence_pieces, sharding, warc
from stowage.session import work_dir

TEXT = "the cat sat on the mat and then went away to the hill top"


def test_rows_without_ids(spark):
    rows = [(None, TEXT), (None, None), (3, TEXT), (4, None), (None, "zz")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(None, "the cat sat on the mat. and then went away."), (2, None)],
                                  "item_id long, text string")
    groups = near_duplicates.near_duplicates(documents).collect()
    assert len(groups) == 5 and all(r.kept for r in groups)
    assert {r.doc_id for r in decontamination.find_leaks(documents, items).collect()} == {None, 3}
    assert decontamination.without_leaks(documents, items).count() == 3
    assert sharding.shuffle_into_shards(documents, 2).count() == 5
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    encoded = sentence_pieces.encode(documents, sentence_pieces.Pieces.load(model)).collect()
    assert sorted(len(r.pieces) > 0 for r in encoded) == [False, False, True, True, True]


def test_long_texts_and_rows_without_ids_are_encoded_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CHUNK_BYTES", 10_000, raising=False)
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    pieces, own = sentence_pieces.Pieces.load(path), SentencePieceProcessor(model_file=path)
    texts = [f"{TEXT} {k} " * 30 for k in range(60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for ids in (range(60), [None] * 60):
            documents = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
            got = sentence_pieces.encode(documents, pieces).withColumn("task", F.spark_partition_id()).collect()
            assert sorted(r.pieces for r in got) == sorted(own.encode(texts))
            assert len({r.task for r in got}) > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pages_without_ids(spark):
    path = work_dir(spark, "test-archives")
    pages = [(None, None, "x" * 1200), (None, "u", None), (3, "u", "x" * 1200)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    assert sorted((r.record_id, r.record_type, r.payload_bytes) for r in got) == [
        ("urn:page:3", "response", 1200), ("urn:page:unknown", "response", 0), ("urn:page:unknown", "response", 1200)]


def test_long_pages_without_ids_or_with_repeated_ones(spark):
    path = work_dir(spark, "test-archives")
    long = "y" * 150_000
    pages = [(None, None, long), (None, None, long), (None, None, "z" + long), (7, "u", long), (7, "u", long), (7, "u", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    assert all(r.complete and r.record_type == "response" for r in got)
    assert sorted((r.record_id, r.payload_bytes) for r in got) == sorted(
        (f"urn:page:{'unknown' if k is None else k}", len(html)) for k, _, html in pages)


def test_shards_keep_a_column_named_size(spark):
    rows = [(k, TEXT[k:], f"own {k}") for k in range(9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _size string")
    got = sharding.shuffle_into_shards(documents, 2).collect()
    assert sorted((r.doc_id, r.text, r._size) for r in got) == rows
