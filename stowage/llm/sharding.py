"""Random order at any size: a two-pass external shuffle into shards.

The first pass scatters records uniformly over buckets that fit in a task's memory,
by a seeded hash of their id.  The second puts each bucket into random order with a
seeded Fisher-Yates shuffle.  The buckets one after another are a random order of
all records, which is cut into shards of equal length and written.

Only one number per bucket, its row count, reaches the driver.  A task that is
repeated gives the same rows in the same order, since the order depends on nothing
but the seed and the records.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.session import work_dir

BUCKET_BYTES = 32 << 20
_BUCKET = "_scatter_bucket"


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, plus one for the record itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(records: DataFrame, shards: int, seed: int = 0, key: str = "doc_id",
                        text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most.  ``records`` keeps its other columns; columns
    already named ``shard`` or ``slot`` are replaced.  Null texts are records like any
    other.  Records that share a ``key`` share a bucket, so keys should be mostly distinct.
    An empty table gives an empty result.
    """
    records = records.drop("shard", "slot")
    size = records.agg(F.sum(text_bytes(F.col(text)))).first()[0] or 0
    buckets = int(size // bucket_bytes + 1)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")
    counts = dict(records.groupBy(bucket.alias("bucket")).count().collect())
    begins = [0, *itertools.accumulate(counts.get(b, 0) for b in range(buckets))]
    total = begins[-1]

    def fisher_yates(group: tuple, rows: pa.Table) -> pa.Table:
        number = group[0].as_py()
        rows = rows.drop_columns([_BUCKET])
        known = pa.table({"key": rows[key], "size": pa.compute.binary_length(rows[text]), "text": rows[text]})
        order = pa.compute.sort_indices(known, [(c, "ascending") for c in known.column_names]).to_numpy().copy()
        np.random.default_rng([seed, number]).shuffle(order)
        place = begins[number] + np.arange(len(order), dtype=np.int64)
        shard = ((place + 1) * shards - 1) // max(total, 1)
        return (rows.take(pa.array(order))
                .append_column("shard", pa.array(shard.astype(np.int32)))
                .append_column("slot", pa.array(place - shard * total // shards)))

    schema = T.StructType([*records.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])
    return records.withColumn(_BUCKET, bucket).groupBy(_BUCKET).applyInArrow(fisher_yates, schema)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """One folder per shard; each file holds a run of consecutive slots in order."""
    (shuffled.sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Write all documents in random order into shards and list what the shards hold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = work_dir(spark, "shards")
    write_shards(shuffle_into_shards(documents, shards), path)
    schema = "doc_id long, text string, slot long, shard int"
    written = spark.read.schema(schema).parquet(path)
    return written.select("doc_id", text_bytes(F.col("text")).alias("size"),
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
