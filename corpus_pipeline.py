"""From raw documents to training input: five filters and encoders, one after another.

Each stage works on all documents that the one before kept.  Its result is written to
shared storage and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.llm.decontamination import drop_leaked_documents
from stowage.llm.language_id import keep_known_languages
from stowage.llm.near_duplicates import keep_one_of_each
from stowage.llm.quality_rules import keep_good_documents
from stowage.llm.sentence_pieces import encode_corpus
from stowage.session import work_dir

STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_leaked_documents),
    ("pieces", encode_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; returns doc_id, pieces, n_pieces."""
    path = work_dir(spark, "corpus")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{path}/{number}-{name}")
        documents = spark.read.parquet(f"{path}/{number}-{name}")
    return documents
