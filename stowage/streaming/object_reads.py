"""The last access of every stored file, kept current while access logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowage.operators.access import SENT, idle_files
from stowage.plans.storage import SNAPSHOT_TIME
from stowage.session import work_dir
from stowage.sources.snapshots import SCHEMAS, Snapshot, as_pattern


def read_access_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Access-log rows (Parquet, object_reads schema) under ``path``, a folder or pattern, as a stream."""
    return (spark.readStream.schema(SCHEMAS["object_reads"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))


def start_access_totals(reads: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start adding up reads; the state has one row per path, and each batch writes those it changed.

    Every ``read_id`` counts once, however late it is delivered again: the ids seen so far
    are state too, so keep it in RocksDB.  A batch that is run again after a failure
    replaces what it wrote before.
    """
    sent = reads.where(F.col("status").isin(*SENT)).dropDuplicates(["read_id"])
    totals = sent.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_reads"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_read"),
        F.max("read_time").alias("last_read_time"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{checkpoint}/state"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_access(spark: SparkSession, sink: str, objects: DataFrame, snapshot: str) -> DataFrame:
    """Every listed file with all reads up to now and its idle days at ``snapshot``."""
    columns = "path string, n_reads bigint, bytes_read bigint, last_read_time timestamp"
    written = spark.read.schema(f"{columns}, batch_id bigint").parquet(sink)
    newest = F.max_by(F.struct("n_reads", "bytes_read", "last_read_time"), "batch_id").alias("totals")
    return idle_files(objects, written.groupBy("path").agg(newest).select("path", "totals.*"), snapshot)


def object_last_access_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the access stream over the snapshot's reads and return the files' last access."""
    t, run = Snapshot(spark, tables_dir), work_dir(spark, "last-access")
    start_access_totals(read_access_stream(spark, as_pattern(t.path("object_reads"))), f"{run}/totals",
                        f"{run}/checkpoint").awaitTermination()
    return current_access(spark, f"{run}/totals", t.objects, SNAPSHOT_TIME)
