"""Bucket listings: distinct objects, their workspaces and listing statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions import paths as P
from stowage.functions import times as T
from stowage.functions import units as U

WS = ["namespace", "workspace_name"]
# Listed files whose folders one task adds up at a time.
FILES_PER_TASK = 50_000


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per path: listing rows with the same path are copies.

    Copies agree in every column.  One shuffle keyed by path, so no bucket, however
    large, lands in a single task, and later joins keyed by path reuse the partitioning;
    whole rows are then compared by hash, without a sort.
    """
    return objects.where(F.col("path").isNotNull()).repartition("path").distinct()


def workspace_buckets(workspaces: DataFrame) -> DataFrame:
    return workspaces.select(*WS, "bucket_name")


def workspace_objects(objects: DataFrame, workspaces: DataFrame,
                      columns=("size_bytes",)) -> DataFrame:
    """Distinct objects with the workspace whose bucket holds them.

    Objects of buckets that belong to no workspace drop out.  The workspace
    side has one row per bucket; the planner broadcasts it when its measured
    size allows and otherwise sort-merges, with adaptive skew splitting for a
    bucket that holds a large share of all objects.
    """
    objs = distinct_objects(objects.select("bucket_name", "path", *columns))
    return objs.join(workspace_buckets(workspaces), "bucket_name")


def bucket_object_counts(objects: DataFrame) -> DataFrame:
    """Per bucket: distinct objects, and those that are not workflow logs."""
    objs = distinct_objects(objects.select("bucket_name", "path"))
    return objs.groupBy("bucket_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~P.is_log("path")).alias("n_files_without_logs"))


def listing(objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Each workspace's listing: one row per distinct object, path unchanged."""
    objs = workspace_objects(objects, workspaces)
    return objs.select(*WS, "bucket_name", "path", "size_bytes")


def path_parts(objects: DataFrame) -> DataFrame:
    """Split each distinct path into bucket, relative path, basename and type."""
    objs = objects.select("path").distinct()
    return objs.select("path", P.is_storage_uri("path").alias("is_storage_uri"),
                       P.uri_bucket("path").alias("bucket"), P.uri_rel("path").alias("rel"),
                       P.basename("path").alias("basename"), P.file_type("path").alias("file_type"))


def bytes_by(ws_objects: DataFrame, *keys) -> DataFrame:
    """Objects, known bytes and unknown sizes per workspace and ``keys``."""
    return ws_objects.groupBy(*WS, *keys).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("n_unknown_size"))


def storage_by_file_type(objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    objs = workspace_objects(objects, workspaces).withColumn("file_type", P.file_type("path"))
    return bytes_by(objs, "file_type")


def objects_by_age(objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Objects and known bytes per workspace, creation year (UTC) and class."""
    objs = workspace_objects(objects, workspaces, ("size_bytes", "time_created", "storage_class"))
    objs = objs.withColumn("year", F.year(T.utc_date("time_created")).cast("int"))
    return bytes_by(objs, "year", "storage_class").drop("n_unknown_size")


def object_age(objects: DataFrame, workspaces: DataFrame, stale_before: str) -> DataFrame:
    """First and last creation time, and objects older than ``stale_before``."""
    objs = workspace_objects(objects, workspaces, ("size_bytes", "time_created"))
    stale = F.col("time_created") < T.utc_instant(stale_before)
    return objs.groupBy(*WS).agg(
        F.min("time_created").alias("first_created"),
        F.max("time_created").alias("last_created"),
        F.count_if(stale).alias("n_stale"),
        F.coalesce(F.sum(F.when(stale, F.col("size_bytes"))), F.lit(0)).cast("bigint")
        .alias("stale_bytes"))


def duplicate_content(objects: DataFrame) -> DataFrame:
    """Content stored more than once: same digest and size on distinct paths.

    A digest shared by a huge number of objects (empty files, say) is counted
    with partial aggregates, so no group is ever gathered into one task.
    """
    objs = distinct_objects(objects.select("bucket_name", "path", "size_bytes", "md5_hash")) \
        .where(F.col("md5_hash").isNotNull() & F.col("size_bytes").isNotNull())
    g = objs.groupBy("md5_hash", "size_bytes").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_distinct("bucket_name").alias("n_buckets"))
    return g.where(F.col("n_objects") >= 2).select(
        "md5_hash", "size_bytes", "n_objects", "n_buckets",
        ((F.col("n_objects") - 1) * F.col("size_bytes")).alias("extra_bytes"))


def approx_distinct_by_namespace(objects: DataFrame, workspaces: DataFrame,
                                 lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct paths per namespace from mergeable sketches.

    One HyperLogLog sketch per bucket is built map-side, only the sketches
    meet the workspace table, and they are unioned per namespace: the
    listing is never shuffled.  Repeated rows cannot inflate the estimate.
    """
    sketches = objects.groupBy("bucket_name").agg(
        F.hll_sketch_agg("path", lg_config_k).alias("sketch"))
    per_ns = sketches.join(workspace_buckets(workspaces), "bucket_name") \
        .groupBy("namespace").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return per_ns.select("namespace", F.hll_sketch_estimate("sketch").cast("bigint")
                         .alias("approx_objects"))


def approx_size_quantiles(objects: DataFrame, workspaces: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per workspace.

    The quantile sketch merges partially before the shuffle; its rank error is
    at most n / accuracy.
    """
    objs = workspace_objects(objects, workspaces).where(F.col("size_bytes").isNotNull())
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    g = objs.groupBy(*WS).agg(F.count(F.lit(1)).alias("n_sized"), q.alias("q"))
    return g.select(*WS, "n_sized", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def frequent_file_types(objects: DataFrame, min_share: float = 0.01) -> DataFrame:
    """File types making up at least ``min_share`` of all distinct objects.

    Counts are exact: distinct paths per type aggregate partially before the
    shuffle, and the total arrives as a scalar subquery.
    """
    objs = objects.select("path").distinct().withColumn("file_type", P.file_type("path"))
    counts = objs.groupBy("file_type").agg(F.count(F.lit(1)).alias("approx_count"))
    total = objs.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total)


def usage_reconciliation(workspaces: DataFrame, bucket_usage: DataFrame,
                         objects: DataFrame) -> DataFrame:
    """Reported bucket usage against the sum of listed sizes, per workspace."""
    usage = bucket_usage.select(*WS, "usage_bytes").dropDuplicates(WS)
    per_bucket = distinct_objects(objects.select("bucket_name", "path", "size_bytes")) \
        .groupBy("bucket_name").agg(
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("listed_bytes"),
            F.count(F.lit(1)).alias("n_objects"),
            F.count_if(F.col("size_bytes").isNull()).alias("n_unknown_size"))
    out = workspaces.select(*WS, "bucket_name").join(usage, WS, "left") \
        .join(per_bucket, "bucket_name", "left")
    listed = F.coalesce("listed_bytes", F.lit(0)).cast("bigint")
    return out.select(*WS, F.col("usage_bytes").alias("reported_bytes"),
                      listed.alias("listed_bytes"),
                      F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
                      F.coalesce("n_unknown_size", F.lit(0)).cast("bigint").alias("n_unknown_size"),
                      (F.col("usage_bytes") - listed).alias("difference"))


def folder_sizes(objects: DataFrame) -> DataFrame:
    """Files, known bytes and unknown sizes below every folder, at every level.

    Files are first added up in the folder that holds them; only those totals are handed
    to all folders above, so a huge folder costs a row for each folder inside it.

    Folder names are long and each is held in memory with its totals, so rows are dealt out
    to as many tasks as their number asks for.  Each task adds up its own before it passes
    them on.
    """
    tasks = max(objects.sparkSession.sparkContext.defaultParallelism, objects.count() // FILES_PER_TASK + 1)

    def dealt(rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("_task", F.pmod(F.xxhash64(key), F.lit(tasks)).cast("int")).repartitionById(tasks, "_task")

    def added(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n_files", "total_bytes", "n_unknown_size")])

    files = dealt(objects.where("path IS NOT NULL").select("path", "size_bytes"), "path").distinct()
    held = files.groupBy("_task", F.element_at(P.folders_of("path"), -1).alias("path")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("n_unknown_size"))
    held = added(dealt(held, "path"), "_task", "path")
    totals = added(held.withColumn("folder", F.explode(P.folders_of("path"))), "_task", "folder")
    return added(dealt(totals, "folder"), "_task", "folder").select(
        "folder", "n_files", F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"), "n_unknown_size")


def storage_history(objects: DataFrame, workspaces: DataFrame, bucket_locations: DataFrame, snapshot: str) -> DataFrame:
    """What each workspace held at every month's end, from its first file to the ``snapshot``.

    Goes by creation times, so files removed since are missing.  Months without new files
    have a row too.  ``cost`` is the month's price at today's rates.
    """
    made = workspace_objects(objects, workspaces, ("size_bytes", "time_created"))
    last = F.trunc(T.utc_date(T.utc_instant(snapshot)), "month")
    month = F.least(F.trunc(T.utc_date("time_created"), "month"), last).alias("month")
    added = made.groupBy(*WS, "bucket_name", month).agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("bytes"))
    calendar = added.groupBy(*WS, "bucket_name").agg(F.min("month").alias("first")).select(
        *WS, "bucket_name", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy(*WS).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = calendar.join(added, [*WS, "bucket_name", "month"], "left").select(
        *WS, "bucket_name", "month", F.sum("n").over(so_far).alias("n_objects"),
        F.coalesce("bytes", F.lit(0)).alias("bytes_added"), F.coalesce(F.sum("bytes").over(so_far), F.lit(0)).alias("bytes_held"))
    location = F.coalesce("location_type", F.lit(U.MULTI_REGION))
    return held.join(bucket_locations.select("bucket_name", "location_type"), "bucket_name", "left").select(
        *WS, "month", "n_objects", "bytes_added", "bytes_held",
        U.monthly_cost(location, U.tebibytes("bytes_held")).alias("cost"))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per path: the one with the greatest generation."""
    cols = [c for c in rows.columns if c != "path"]
    g = rows.groupBy("path").agg(F.max_by(F.struct(*cols), F.col("generation")).alias("r"))
    return g.select(F.col("r.bucket_name"), "path",
                    *[F.col(f"r.{c}") for c in cols if c != "bucket_name"])


def path_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct paths of ``a`` that are not in ``b``."""
    return a.select("path").subtract(b.select("path"))


def path_intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct paths present in both ``a`` and ``b``."""
    return a.select("path").intersect(b.select("path"))


def attach_sizes(paths: DataFrame, objects: DataFrame) -> DataFrame:
    """Size of each listed path; NULL when the path is not listed or its size unknown."""
    sizes = distinct_objects(objects.select("path", "size_bytes"))
    return paths.join(sizes, "path", "left")
