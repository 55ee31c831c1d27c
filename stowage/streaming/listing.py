"""Annotate bucket listing rows as they arrive, with the batch cleanup flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowage.operators import cleanup as C
from stowage.operators import references as R
from stowage.session import work_dir
from stowage.sources.snapshots import SCHEMAS, Snapshot, as_pattern

WS = ["namespace", "workspace_name"]


def read_objects_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """Listing files (Parquet, objects schema) under ``path`` as a stream.

    ``path`` is a folder that new files land in, or a pattern that names files and folders.
    """
    return (spark.readStream.schema(SCHEMAS["objects"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))


def start_listing_annotation(objects_stream: DataFrame, workspaces: DataFrame,
                             references: DataFrame, submissions: DataFrame, sink: str,
                             checkpoint: str, keep: Iterable[str] = C.DEFAULT_KEEP,
                             submissions_only: bool = False,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream: each new distinct path is annotated once and appended.

    Paths are de-duplicated across the whole stream by checkpointed state, so
    a path arriving twice, or a batch replayed after a restart, yields one
    row.  The fixed sides (workspace buckets, referenced paths, submission ids)
    are computed once and written below the checkpoint folder before the
    stream starts, so micro-batches never re-parse attribute JSON.

    New rows are written there, too, and annotated from there: plans that hold a stream's
    state can't adapt, so that a large bucket would be left to one task.
    """
    spark = objects_stream.sparkSession
    fixed = f"{checkpoint}/fixed"
    C.bucket_owners(workspaces, submissions).write.mode("overwrite").parquet(f"{fixed}/owners")
    references.select(*WS, "path").distinct().write.mode("overwrite").parquet(f"{fixed}/refs")
    submissions.select(*WS, "submission_id").distinct().write.mode("overwrite") \
        .parquet(f"{fixed}/submissions")
    owners = spark.read.parquet(f"{fixed}/owners")
    refs = spark.read.parquet(f"{fixed}/refs")
    subs = spark.read.parquet(f"{fixed}/submissions")
    keep = list(keep)

    def annotate_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{checkpoint}/arrived/batch_id={batch_id}"
        batch.select("bucket_name", "path", "size_bytes").write.mode("overwrite").parquet(arrived)
        ws_objects = spark.read.schema("bucket_name string, path string, size_bytes bigint").parquet(arrived) \
            .join(owners, "bucket_name")
        out = C.annotate_objects(ws_objects, refs, subs, keep, submissions_only, workspaces=owners)
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    distinct_paths = objects_stream.dropDuplicates(["path"])
    writer = (distinct_paths.writeStream.foreachBatch(annotate_batch)
              .option("checkpointLocation", f"{checkpoint}/state"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_annotations(spark: SparkSession, sink: str) -> DataFrame:
    """The annotated rows written so far."""
    return spark.read.parquet(sink).drop("batch_id")


def listing_stream_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the listing stream over the objects snapshot and return the sink table."""
    t = Snapshot(spark, tables_dir)
    run = work_dir(spark, "listing-annotation")
    query = start_listing_annotation(
        read_objects_stream(spark, as_pattern(t.path("objects"))), t.workspaces,
        R.all_references(t.workspaces, t.entities), t.submissions,
        sink=f"{run}/annotated", checkpoint=f"{run}/checkpoint")
    query.awaitTermination()
    return read_annotations(spark, f"{run}/annotated")
