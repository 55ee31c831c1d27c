"""Bounded, reproducible samples of labelled rows for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hand_over_few(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand rows to Python tasks ``rows`` at a time, for the rest of the session.

    Its default of 10,000 suits narrow rows; as many long texts would take hundreds of
    megabytes in every task, on both sides.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_texts(documents: DataFrame, labelled: DataFrame, label: str, rows: int,
                 read: Column | str = "text") -> pd.DataFrame:
    """Texts, or what ``read`` makes of them, and labels of at most ``rows`` labelled documents that are not held out.

    ``labelled`` has ``doc_id`` and ``label``.  Rows are taken in the order of a
    hash of their id, so the choice neither follows the tables' order nor
    changes between runs.  Only the chosen ids, at most ``rows``, are broadcast
    to the scan that fetches their texts.
    """
    chosen = (labelled.select("doc_id", F.col(label).alias("label"))
              .where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", read).toPandas()
    return found.sort_values(["doc_id", "label"], kind="stable", ignore_index=True)
