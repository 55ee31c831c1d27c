"""Workspace storage reports and archive selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators import costs as C
from stowage.operators import inventory as I
from stowage.operators import workspaces as WK
from stowage.session import work_dir
from stowage.sources import snapshot_files as SF
from stowage.sources import writers as W
from stowage.sources.snapshots import Snapshot

# The listing snapshot was taken at this instant.
SNAPSHOT_TIME = "2025-01-15T00:00:00Z"
REPORT_TAGS = ("archive", "Archive")
MATRIX_TAGS = ("archive", "Archive", "storage", "cleanup-opt-out")
ARCHIVE_TAG = "archive"
ARCHIVE_DESTINATION = "cold-vault-primary"


def _report(t: Snapshot) -> DataFrame:
    return WK.storage_report(t.workspaces, t.bucket_locations, t.bucket_usage,
                             tags=list(REPORT_TAGS))


def storage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workspace's bucket, location, bytes, monthly cost and tags, costliest first."""
    return _report(Snapshot(spark, tables_dir))


def storage_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, what each workspace held and what that cost."""
    t = Snapshot(spark, tables_dir)
    return I.storage_history(t.objects, t.workspaces, t.bucket_locations, SNAPSHOT_TIME)


def tag_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 column per requested tag for every workspace."""
    return WK.tag_matrix(Snapshot(spark, tables_dir).workspaces, list(MATRIX_TAGS))


def archive_agenda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessible workspaces tagged for archive, with their destination bucket."""
    return WK.archive_agenda(Snapshot(spark, tables_dir).workspaces, ARCHIVE_TAG,
                             ARCHIVE_DESTINATION)


def archive_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive agenda with size, cost and the one-year recommendation."""
    t = Snapshot(spark, tables_dir)
    agenda = WK.archive_agenda(t.workspaces, ARCHIVE_TAG, ARCHIVE_DESTINATION)
    report = _report(t).select(F.col("namespace"), F.col("workspace").alias("workspace_name"),
                               "storage_bytes", "cost_per_month")
    inputs = C.cost_inputs(t.workspaces, t.bucket_usage, t.bucket_locations, t.objects)
    rec = C.recommend_storage(C.priced_workspaces(inputs), days=(360,)).select(
        "namespace", "workspace_name", F.col("location").alias("rec_location"),
        F.col("storage_type").alias("rec_storage_type"),
        F.col("difference").alias("rec_difference"))
    out = agenda.join(report, ["namespace", "workspace_name"], "left") \
        .join(rec, ["namespace", "workspace_name"], "left")
    return out.select("namespace", "workspace_name", "bucket", "storage_bytes", "cost_per_month",
                      "rec_location", "rec_storage_type", "rec_difference")


def costliest_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 workspaces with the highest monthly storage cost."""
    return WK.costliest(_report(Snapshot(spark, tables_dir)), 100)


def namespace_storage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage, cost and workspace counts per namespace."""
    return WK.namespace_rollup(_report(Snapshot(spark, tables_dir)))


def workspace_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed workspace rows with sorted tags; invalid attribute rows are written to quarantine."""
    return write_workspace_snapshot(spark, tables_dir, work_dir(spark, "workspace-snapshot"))


def write_workspace_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write typed workspace rows to ``workspaces/`` and those with invalid attributes to ``quarantine/``.

    Returns the written workspace rows.
    """
    good, bad = WK.snapshot_table(Snapshot(spark, tables_dir).workspaces)
    good.write.parquet(f"{out_dir}/workspaces")
    bad.write.parquet(f"{out_dir}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{out_dir}/workspaces")


def bucket_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage and location per workspace, failed lookups as missing values."""
    t = Snapshot(spark, tables_dir)
    return WK.bucket_snapshot(t.workspaces, t.bucket_usage, t.bucket_locations)


def usage_listing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported usage against the listed bytes per workspace."""
    t = Snapshot(spark, tables_dir)
    return I.usage_reconciliation(t.workspaces, t.bucket_usage, t.objects)


# Workspaces idle since this instant (a year before the listing snapshot of
# 2025-01-15) are reported as stale.
STALE_BEFORE = "2024-01-15T00:00:00Z"


def stale_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces with no new object and no submission for a year, with size and cost."""
    t = Snapshot(spark, tables_dir)
    return WK.stale_workspaces(t.workspaces, t.objects, t.submissions, t.bucket_locations,
                               t.bucket_usage, STALE_BEFORE)


def write_storage_report(spark: SparkSession, tables_dir: str, out_dir: str,
                         namespaces: Sequence[str] | None = None, tags: Sequence[str] = REPORT_TAGS) -> None:
    """Write the report as tab-separated text with header, for some or all namespaces."""
    t = Snapshot(spark, tables_dir)
    W.write_table(WK.storage_report(t.workspaces, t.bucket_locations, t.bucket_usage, namespaces, list(tags)), out_dir)


def storage_cost_by_tag(spark: SparkSession, tables_dir: str, config: str,
                        namespaces: Sequence[str] | None = None) -> DataFrame:
    """Bytes and cost per namespace and tag that the file ``config`` names; ``namespaces`` override its own."""
    t, (named, tags) = Snapshot(spark, tables_dir), SF.read_report_config(spark, config)
    return WK.cost_by_tag(t.workspaces, t.bucket_locations, t.bucket_usage, named if namespaces is None else namespaces, tags)


def write_configured_report(spark: SparkSession, tables_dir: str, out_dir: str, config: str,
                            namespaces: Sequence[str] | None = None) -> None:
    """Write the full report with a column per configured tag, and the totals by tag."""
    named, tags = SF.read_report_config(spark, config)
    write_storage_report(spark, tables_dir, f"{out_dir}/report", named if namespaces is None else namespaces, tags)
    W.write_table(storage_cost_by_tag(spark, tables_dir, config, namespaces), f"{out_dir}/by_tag")


def write_archive_agenda(spark: SparkSession, tables_dir: str, out_dir: str, tag: str = ARCHIVE_TAG,
                         destination: str = ARCHIVE_DESTINATION, namespaces: Sequence[str] | None = None) -> None:
    """Write the agenda as headerless TSV: bucket, destination, namespace, name."""
    workspaces = Snapshot(spark, tables_dir).workspaces
    chosen = workspaces if namespaces is None else WK.in_namespaces(workspaces, namespaces)
    W.write_manifest(WK.archive_agenda(chosen, tag, destination), out_dir,
                     ["bucket", "destination", "namespace", "workspace_name"], sep="\t")


# Reference SQL (DuckDB dialect) over the snapshot tables as views of the same
# names; the tests compare each job with it.

def _has_tag_sql(tag: str) -> str:
    return (f"EXISTS (SELECT 1 FROM json_each(w.attributes, '$.\"tag:tags\".items') t "
            f"WHERE t.type = 'VARCHAR' AND t.value ->> '$' = '{tag}')")


STORAGE_REPORT_SQL = f"""
WITH u AS (SELECT DISTINCT ON (namespace, workspace_name) namespace, workspace_name, usage_bytes
           FROM bucket_usage)
SELECT w.namespace, w.workspace_name AS workspace, w.bucket_name AS bucket,
       coalesce(l.location_type, 'multi-region') AS location_type,
       coalesce(l.location, 'US') AS location,
       u.usage_bytes AS storage_bytes,
       u.usage_bytes / 1073741824.0 AS storage_binary_gigabytes,
       u.usage_bytes / 1099511627776.0 AS storage_binary_terabytes,
       u.usage_bytes / 1099511627776.0
           * CASE WHEN coalesce(l.location_type, 'multi-region') = 'multi-region'
                  THEN 26.0 ELSE 20.0 END AS cost_per_month,
       w.last_modified, w.created_by,
       CASE WHEN l.bucket_name IS NULL THEN 0 ELSE 1 END AS location_request_successful,
       CAST({_has_tag_sql('archive')} AS INT) AS tag_archive,
       CAST({_has_tag_sql('Archive')} AS INT) AS tag_archive_2,
       CAST(NOT ({_has_tag_sql('archive')} OR {_has_tag_sql('Archive')}) AS INT) AS no_tags
FROM workspaces w LEFT JOIN bucket_locations l USING (bucket_name)
LEFT JOIN u USING (namespace, workspace_name)
ORDER BY cost_per_month DESC NULLS LAST, namespace, workspace
"""

TAG_MATRIX_SQL = f"""
SELECT namespace, workspace_name,
       CAST({_has_tag_sql('archive')} AS INT) AS tag_archive,
       CAST({_has_tag_sql('Archive')} AS INT) AS tag_archive_2,
       CAST({_has_tag_sql('storage')} AS INT) AS tag_storage,
       CAST({_has_tag_sql('cleanup-opt-out')} AS INT) AS tag_cleanup_opt_out
FROM workspaces w
"""

ARCHIVE_AGENDA_SQL = f"""
SELECT bucket_name AS bucket, 'cold-vault-primary' AS destination, namespace, workspace_name
FROM workspaces w WHERE access_level <> 'NO ACCESS' AND {_has_tag_sql('archive')}
"""

COSTLIEST_WORKSPACES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cost_per_month DESC NULLS LAST, namespace, workspace)
            AS INT) AS rank, namespace, workspace, storage_bytes, cost_per_month
FROM ({STORAGE_REPORT_SQL}) ORDER BY rank LIMIT 100
"""

NAMESPACE_STORAGE_ROLLUP_SQL = f"""
SELECT namespace, count(*) AS n_workspaces,
       count(*) FILTER (WHERE storage_bytes IS NULL) AS n_without_usage,
       coalesce(sum(storage_bytes), 0) AS total_bytes,
       coalesce(sum(cost_per_month), 0.0) AS total_cost_per_month
FROM ({STORAGE_REPORT_SQL}) GROUP BY namespace
"""

WORKSPACE_SNAPSHOT_TABLE_SQL = """
SELECT workspace_id, namespace, workspace_name, bucket_name, access_level, created_by,
       last_modified,
       list_sort(coalesce((SELECT list(t.value ->> '$') FROM
                           json_each(w.attributes, '$."tag:tags".items') t
                           WHERE t.type = 'VARCHAR'), [])) AS tags,
       CAST(len(json_keys(attributes)) AS INT) AS n_attributes
FROM workspaces w
WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
"""

BUCKET_SNAPSHOT_INGEST_SQL = """
WITH u AS (SELECT DISTINCT ON (namespace, workspace_name) namespace, workspace_name, usage_bytes
           FROM bucket_usage)
SELECT w.namespace, w.workspace_name, w.bucket_name, u.usage_bytes,
       u.namespace IS NOT NULL AS usage_found, l.location_type, l.location,
       l.bucket_name IS NOT NULL AS location_found
FROM workspaces w LEFT JOIN u USING (namespace, workspace_name)
LEFT JOIN bucket_locations l USING (bucket_name)
"""

STALE_WORKSPACES_SQL = """
WITH u AS (SELECT DISTINCT ON (namespace, workspace_name) namespace, workspace_name, usage_bytes
           FROM bucket_usage),
o AS (SELECT bucket_name, max(time_created) AS last_object_created FROM objects GROUP BY 1),
s AS (SELECT namespace, workspace_name, max(submission_date) AS last_submission
      FROM submissions GROUP BY ALL)
SELECT w.namespace, w.workspace_name, w.bucket_name, o.last_object_created, s.last_submission,
       u.usage_bytes AS storage_bytes,
       u.usage_bytes / 1099511627776.0
           * CASE WHEN coalesce(l.location_type, 'multi-region') = 'multi-region'
                  THEN 26.0 ELSE 20.0 END AS cost_per_month
FROM workspaces w LEFT JOIN bucket_locations l USING (bucket_name)
LEFT JOIN u USING (namespace, workspace_name) LEFT JOIN o USING (bucket_name)
LEFT JOIN s USING (namespace, workspace_name)
WHERE NOT (coalesce(o.last_object_created >= TIMESTAMP '2024-01-15 00:00:00', false)
           OR coalesce(s.last_submission >= TIMESTAMP '2024-01-15 00:00:00', false))
"""

USAGE_LISTING_RECONCILIATION_SQL = """
WITH u AS (SELECT DISTINCT ON (namespace, workspace_name) namespace, workspace_name, usage_bytes
           FROM bucket_usage),
o AS (SELECT DISTINCT ON (path) bucket_name, path, size_bytes FROM objects),
b AS (SELECT bucket_name, coalesce(sum(size_bytes), 0) AS listed, count(*) AS n,
             count(*) FILTER (WHERE size_bytes IS NULL) AS unknown FROM o GROUP BY bucket_name)
SELECT w.namespace, w.workspace_name, u.usage_bytes AS reported_bytes,
       coalesce(b.listed, 0) AS listed_bytes, coalesce(b.n, 0) AS n_objects,
       coalesce(b.unknown, 0) AS n_unknown_size,
       u.usage_bytes - coalesce(b.listed, 0) AS difference
FROM workspaces w LEFT JOIN u USING (namespace, workspace_name) LEFT JOIN b USING (bucket_name)
"""
