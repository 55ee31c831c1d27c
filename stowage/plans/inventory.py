"""Listing analytics: what is stored where, how old, how big, how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators import cleanup as CL
from stowage.operators import inventory as I
from stowage.sources import writers as W
from stowage.sources.snapshots import Snapshot

# Objects created before this instant are "stale": untouched for over a year
# before the listing snapshot of 2025-01-15.
STALE_BEFORE = "2024-01-15T00:00:00Z"


def bucket_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workspace's listing with sizes, every object kept."""
    t = Snapshot(spark, tables_dir)
    return I.listing(t.objects, t.workspaces)


def object_path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket, relative path, basename and file type of each path."""
    return I.path_parts(Snapshot(spark, tables_dir).objects)


def storage_by_file_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed bytes per workspace and file type."""
    t = Snapshot(spark, tables_dir)
    return I.storage_by_file_type(t.objects, t.workspaces)


def objects_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes per workspace, creation year and storage class."""
    t = Snapshot(spark, tables_dir)
    return I.objects_by_age(t.objects, t.workspaces)


def object_age_by_workspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest and newest object per workspace, and the bytes untouched for a year."""
    t = Snapshot(spark, tables_dir)
    return I.object_age(t.objects, t.workspaces, STALE_BEFORE)


def duplicate_content_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content stored more than once and the bytes the extra copies take."""
    return I.duplicate_content(Snapshot(spark, tables_dir).objects)


def approx_distinct_objects_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct files per namespace from mergeable sketches."""
    t = Snapshot(spark, tables_dir)
    return I.approx_distinct_by_namespace(t.objects, t.workspaces)


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 object size per workspace."""
    t = Snapshot(spark, tables_dir)
    return I.approx_size_quantiles(t.objects, t.workspaces)


def frequent_file_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File types making up at least one percent of all listed objects."""
    return I.frequent_file_types(Snapshot(spark, tables_dir).objects)


def submission_storage_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes whose paths contain each submission's id."""
    t = Snapshot(spark, tables_dir)
    return CL.submission_storage(t.submissions, I.workspace_objects(t.objects, t.workspaces))


# The listing snapshot was taken on this day.
SNAPSHOT_TIME = "2025-01-15T00:00:00Z"


def submission_output_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission outputs (files, bytes) by submission status and age band."""
    t = Snapshot(spark, tables_dir)
    per_submission = CL.submission_storage(t.submissions,
                                           I.workspace_objects(t.objects, t.workspaces))
    return CL.submission_retention(per_submission, SNAPSHOT_TIME)


def folder_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total files and bytes of every folder at every level."""
    return I.folder_sizes(Snapshot(spark, tables_dir).objects)


def write_folder_sizes(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One ``size,folder`` line per folder, without header."""
    W.write_manifest(folder_sizes(spark, tables_dir), out_dir, ["total_bytes", "folder"])


def write_bucket_listings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Per bucket: a headerless path list and a ``size,path`` list.

    The de-duplicated listing is persisted while both lists are written.
    """
    listing = bucket_listing(spark, tables_dir).persist()
    try:
        W.write_manifest(listing, f"{out_dir}/paths", ["path"], partition_by=["bucket_name"])
        # An unknown size is an empty field, so every line keeps its comma.
        sized = listing.withColumn("size_text", F.coalesce(F.col("size_bytes").cast("string"),
                                                           F.lit("")))
        W.write_manifest(sized, f"{out_dir}/sizes", ["size_text", "path"],
                         partition_by=["bucket_name"])
    finally:
        listing.unpersist()


# Reference SQL (DuckDB dialect) over the snapshot tables as views of the same
# names; the tests compare each job with it.

_WORKSPACE_OBJECTS_SQL = """
wo AS (
  SELECT w.namespace, w.workspace_name, o.*
  FROM (SELECT DISTINCT ON (path) * FROM objects) o JOIN workspaces w USING (bucket_name))
"""

BUCKET_LISTING_SQL = f"""
WITH {_WORKSPACE_OBJECTS_SQL}
SELECT namespace, workspace_name, bucket_name, path, size_bytes FROM wo
"""

OBJECT_PATH_PARTS_SQL = """
WITH p AS (SELECT DISTINCT path FROM objects)
SELECT path, starts_with(path, 'gs://') AS is_storage_uri,
       CASE WHEN starts_with(path, 'gs://') THEN split_part(substr(path, 6), '/', 1) END AS bucket,
       CASE WHEN starts_with(path, 'gs://') AND strpos(substr(path, 6), '/') > 0
            THEN substr(substr(path, 6), strpos(substr(path, 6), '/') + 1) END AS rel,
       string_split(path, '/')[-1] AS basename,
       string_split(string_split(path, '/')[-1], '.')[-1] AS file_type
FROM p
"""

STORAGE_BY_FILE_TYPE_SQL = f"""
WITH {_WORKSPACE_OBJECTS_SQL}
SELECT namespace, workspace_name, string_split(string_split(path, '/')[-1], '.')[-1] AS file_type,
       count(*) AS n_objects, coalesce(sum(size_bytes), 0) AS total_bytes,
       count(*) FILTER (WHERE size_bytes IS NULL) AS n_unknown_size
FROM wo GROUP BY ALL
"""

OBJECTS_BY_AGE_SQL = f"""
WITH {_WORKSPACE_OBJECTS_SQL}
SELECT namespace, workspace_name, CAST(year(time_created) AS INT) AS year, storage_class,
       count(*) AS n_objects, coalesce(sum(size_bytes), 0) AS total_bytes
FROM wo GROUP BY ALL
"""

OBJECT_AGE_BY_WORKSPACE_SQL = f"""
WITH {_WORKSPACE_OBJECTS_SQL}
SELECT namespace, workspace_name, min(time_created) AS first_created,
       max(time_created) AS last_created,
       count(*) FILTER (WHERE time_created < TIMESTAMP '2024-01-15 00:00:00') AS n_stale,
       coalesce(sum(size_bytes) FILTER (WHERE time_created < TIMESTAMP '2024-01-15 00:00:00'), 0)
           AS stale_bytes
FROM wo GROUP BY ALL
"""

DUPLICATE_CONTENT_OBJECTS_SQL = """
WITH o AS (SELECT DISTINCT ON (path) * FROM objects
           WHERE md5_hash IS NOT NULL AND size_bytes IS NOT NULL)
SELECT md5_hash, size_bytes, count(*) AS n_objects, count(DISTINCT bucket_name) AS n_buckets,
       (count(*) - 1) * size_bytes AS extra_bytes
FROM o GROUP BY md5_hash, size_bytes HAVING count(*) >= 2
"""

SUBMISSION_STORAGE_ATTRIBUTION_SQL = f"""
WITH {_WORKSPACE_OBJECTS_SQL},
h AS (
  SELECT s.submission_id, count(wo.path) AS n, coalesce(sum(wo.size_bytes), 0) AS b,
         count(wo.path) FILTER (WHERE wo.size_bytes IS NULL) AS u
  FROM submissions s LEFT JOIN wo
    ON wo.namespace = s.namespace AND wo.workspace_name = s.workspace_name
   AND contains(wo.path, s.submission_id)
  GROUP BY s.submission_id)
SELECT s.submission_id, s.namespace, s.workspace_name, s.status, s.submission_date,
       h.n AS n_objects, h.b AS total_bytes, h.u AS n_unknown_size
FROM submissions s JOIN h USING (submission_id)
"""

SUBMISSION_OUTPUT_RETENTION_SQL = f"""
WITH a AS ({SUBMISSION_STORAGE_ATTRIBUTION_SQL}),
b AS (
  SELECT *, CASE WHEN datediff('day', submission_date, TIMESTAMP '2025-01-15 00:00:00') >= 730
                 THEN 'over 2 years'
                 WHEN datediff('day', submission_date, TIMESTAMP '2025-01-15 00:00:00') >= 365
                 THEN '1-2 years'
                 WHEN datediff('day', submission_date, TIMESTAMP '2025-01-15 00:00:00') >= 90
                 THEN '90-364 days'
                 WHEN datediff('day', submission_date, TIMESTAMP '2025-01-15 00:00:00') >= 30
                 THEN '30-89 days'
                 ELSE 'under 30 days' END AS age_band
  FROM a)
SELECT status, age_band, count(*) AS n_submissions, sum(n_objects) AS n_objects,
       sum(total_bytes) AS total_bytes, sum(n_unknown_size) AS n_unknown_size
FROM b GROUP BY status, age_band
"""

FREQUENT_FILE_TYPES_SQL = """
WITH p AS (SELECT DISTINCT path FROM objects),
t AS (SELECT string_split(string_split(path, '/')[-1], '.')[-1] AS file_type, count(*) AS n
      FROM p GROUP BY 1)
SELECT file_type, n AS approx_count FROM t WHERE n >= 0.01 * (SELECT count(*) FROM p)
"""
