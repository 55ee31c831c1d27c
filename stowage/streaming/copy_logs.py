"""Per-log copy totals kept up to date while copy logs are still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowage.operators import transfers as T
from stowage.session import work_dir
from stowage.sources.snapshots import SCHEMAS, Snapshot, as_pattern


def read_copy_log_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int = 1000) -> DataFrame:
    """Copy-log rows (Parquet, copy_log schema) under ``path`` as a stream.

    ``path`` is a folder that new files land in, or a pattern that names files and folders.
    """
    return (spark.readStream.schema(SCHEMAS["copy_log"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))


def start_copy_totals(copy_log_stream: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the running aggregate; each batch writes the logs whose totals changed.

    Totals live in checkpointed aggregation state, so every row counts once
    however often the job stops and restarts.
    """
    ok = F.col("result") == T.OK
    totals = copy_log_stream.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("n_files_attempted"),
        F.count_if(ok).alias("n_files_success"),
        F.coalesce(F.sum("source_size"), F.lit(0)).cast("bigint").alias("bytes_attempted"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes_transferred"))), F.lit(0)).cast("bigint")
        .alias("bytes_success"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{checkpoint}/state"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Latest totals per log: the row from the newest batch that updated it."""
    rows = spark.read.parquet(sink)
    cols = [c for c in rows.columns if c not in ("log_name", "batch_id")]
    latest = rows.groupBy("log_name").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("t"))
    return T.finish_copy_summary(latest.select("log_name", "t.*"))


def copy_log_stream_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the copy-log stream over the snapshot and return the current totals."""
    t = Snapshot(spark, tables_dir)
    run = work_dir(spark, "copy-log-totals")
    query = start_copy_totals(read_copy_log_stream(spark, as_pattern(t.path("copy_log"))),
                              sink=f"{run}/totals", checkpoint=f"{run}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{run}/totals")
