"""Corpus stages: what they keep of odd tables, with and without Arrow."""

from __future__ import annotations

import pytest

from stowage.llm import decontamination, language_id, near_duplicates, quality_rules
from stowage.session import work_dir
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, language string, quality double, _quality_score string"
STAGES = [language_id.keep_known_languages, quality_rules.keep_good_documents, near_duplicates.keep_one_of_each,
          decontamination.drop_leaked_documents]


@pytest.fixture(params=["true", "false"])
def arrow(spark, request):
    before = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", request.param)
    yield
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", before)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_on_real_labels_keeps_columns_as_they_are(spark, arrow, stage):
    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, documents, folder)
    assert kept.schema == documents.schema
    rows = {tuple(r) for r in documents.collect()}
    got = [tuple(r) for r in kept.collect()]
    assert len(rows) * 0.5 < len(got) <= len(rows) and set(got) <= rows


def tables_of(spark, rows: list) -> tuple:
    """A folder with tables of made-up documents without any label."""
    folder = work_dir(spark, "stage-tables")
    documents = spark.createDataFrame(rows, SCHEMA)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


@pytest.mark.parametrize("stage", STAGES)
def test_stage_without_labels_keeps_plain_texts(spark, stage):
    texts = ["one plain text about the weather of today", None, "", "another text that says something else entirely"]
    rows = [(k if k else None, text, None, None, None, "mine", 0.5, "kept") for k, text in enumerate(texts)]
    documents, folder = tables_of(spark, rows)
    got = {tuple(r) for r in stage(spark, documents, folder).collect()}
    assert {rows[0], rows[3]} <= got <= set(rows)
    documents, folder = tables_of(spark, [])
    assert stage(spark, documents, folder).count() == 0
