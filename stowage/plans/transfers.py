"""Copy, mirror and restore plans; copy-log reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.json_text import quoted
from stowage.operators import cohorts as CO
from stowage.operators import entity_graph as G
from stowage.operators import references as R
from stowage.operators import transfers as T
from stowage.operators import workspaces as WK
from stowage.operators.move_impact import move_impact
from stowage.plans.references import WORKSPACE_REFERENCES_SQL
from stowage.plans.storage import ARCHIVE_AGENDA_SQL, ARCHIVE_DESTINATION, ARCHIVE_TAG, SNAPSHOT_TIME
from stowage.sources import writers as W
from stowage.sources.snapshots import Snapshot


def _workspace_objects(t: Snapshot) -> DataFrame:
    return t.objects.join(t.workspaces.select("bucket_name"), "bucket_name", "left_semi")


def plan_archive_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every object of every agenda workspace, with the log they write."""
    t = Snapshot(spark, tables_dir)
    agenda = WK.archive_agenda(t.workspaces, ARCHIVE_TAG, ARCHIVE_DESTINATION)
    return T.plan_archive(agenda, t.objects)


def plan_bucket_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every workspace bucket into the archive bucket, nested under its name."""
    return T.plan_copy(_workspace_objects(Snapshot(spark, tables_dir)), ARCHIVE_DESTINATION)


def plan_bucket_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror every workspace bucket into ``<bucket>-mirror``."""
    return T.plan_mirror(_workspace_objects(Snapshot(spark, tables_dir)))


def plan_bucket_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore successfully archived files to their original buckets."""
    log = Snapshot(spark, tables_dir).copy_log
    uris = log.where(F.col("result") == T.OK).select(F.col("destination").alias("uri")).distinct()
    return T.plan_restore(uris)


def restore_plan_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every logged destination back to its source."""
    return T.plan_restore_from_copy_log(Snapshot(spark, tables_dir).copy_log)


def copy_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes attempted versus succeeded per copy log."""
    return T.copy_summary(Snapshot(spark, tables_dir).copy_log)


def copied_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources each log shows as copied, which may then be removed."""
    return T.copied_sources(Snapshot(spark, tables_dir).copy_log)


def rewrite_references_after_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References pointed at their copy's new location."""
    t = Snapshot(spark, tables_dir)
    return T.rewrite_references(R.all_references(t.workspaces, t.entities), t.copy_log)


def data_model_after_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspace attributes and metadata rows in which moved files have their new names."""
    t = Snapshot(spark, tables_dir)
    return T.data_model_after_move(t.workspaces, t.entities, t.copy_log)


def write_data_model(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the renewed data model per workspace and entity type, a JSON record a line, ready to upload."""
    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f'"{name}":'), value)

    rows = data_model_after_move(spark, tables_dir)
    record = F.concat(F.lit("{"), F.concat_ws(",", field("name", quoted(F.col("entity_name"))), field(
        "entityType", quoted(F.col("entity_type"))), field("attributes", F.col("attributes"))), F.lit("}"))
    W.write_manifest(rows.withColumn("record", record), out_dir, ["record"], partition_by=[*T.WS, "entity_type"])


def copy_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many copies ran at once in each log, and how fast data moved."""
    return T.copy_concurrency(Snapshot(spark, tables_dir).copy_log)


def copy_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object of a copied bucket: copied, failed or not attempted."""
    t = Snapshot(spark, tables_dir)
    return T.copy_verification(t.objects, t.copy_log)


def retry_failed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose copy never succeeded, with how they last failed."""
    return T.retry_failed_copies(Snapshot(spark, tables_dir).copy_log)


# Dollars for reading a gibibyte back out of the archive class.
ARCHIVE_RETRIEVAL_PRICE = 0.05


def archive_move_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the move of each agenda workspace has come."""
    t = Snapshot(spark, tables_dir)
    agenda = WK.archive_agenda(t.workspaces, ARCHIVE_TAG, ARCHIVE_DESTINATION)
    return T.move_summary(agenda, T.move_status(agenda, t.objects, t.copy_log))


def restore_referenced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring back from the archive only the files that metadata still names."""
    t = Snapshot(spark, tables_dir)
    return T.restore_referenced(R.all_references(t.workspaces, t.entities), t.copy_log, ARCHIVE_RETRIEVAL_PRICE)


def _move_impact(t: Snapshot, agenda: DataFrame) -> DataFrame:
    refs = R.all_references(t.workspaces, t.entities)
    return move_impact(agenda, t.objects, t.object_reads, refs, t.workspaces, SNAPSHOT_TIME).select(
        *T.WS, "bucket", "person", "n_files_read", "last_read", "n_mentions", "n_workspaces")


def archive_move_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who reads or mentions files of a bucket that is about to move."""
    t = Snapshot(spark, tables_dir)
    return _move_impact(t, WK.archive_agenda(t.workspaces, ARCHIVE_TAG, ARCHIVE_DESTINATION))


def write_move_impact(spark: SparkSession, tables_dir: str, out_dir: str, tag: str = ARCHIVE_TAG,
                      destination: str = ARCHIVE_DESTINATION, namespaces: Sequence[str] | None = None) -> None:
    """Write whom to tell before the buckets tagged ``tag`` move to ``destination``."""
    t = Snapshot(spark, tables_dir)
    chosen = t.workspaces if namespaces is None else WK.in_namespaces(t.workspaces, namespaces)
    W.write_table(_move_impact(t, WK.archive_agenda(chosen, tag, destination)), out_dir)


def _cohort_files(t: Snapshot) -> DataFrame:
    members = G.set_member_files(t.entities, R.entity_attribute_references(t.entities))
    return CO.cohort_files(members, t.objects, t.copy_log, t.workspaces)


def cohort_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sample set's files are in place, archived or missing, and what bringing them back costs."""
    return CO.readiness(_cohort_files(Snapshot(spark, tables_dir)), ARCHIVE_RETRIEVAL_PRICE)


def write_cohort_readiness(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the sets' readiness and, per set, ``source,destination`` restore lists and the missing files.

    Nothing is copied.  ``files/`` holds every file's state; the lists are made from it.
    """
    W.write_table(_cohort_files(Snapshot(spark, tables_dir)), f"{out_dir}/files", fmt="parquet")
    files = spark.read.parquet(f"{out_dir}/files")
    W.write_table(CO.readiness(files, ARCHIVE_RETRIEVAL_PRICE), f"{out_dir}/readiness")
    W.write_manifest(files.where("state = 'archived'"), f"{out_dir}/restore", ["archived_at", "path"], partition_by=CO.SET_KEY)
    W.write_manifest(files.where("state = 'missing'"), f"{out_dir}/missing", ["path"], partition_by=CO.SET_KEY)


def write_move_status(spark: SparkSession, tables_dir: str, out_dir: str, tag: str = ARCHIVE_TAG,
                      destination: str = ARCHIVE_DESTINATION, namespaces: Sequence[str] | None = None) -> None:
    """Write the moves' status and, per copy log, what is still to copy and what may be removed."""
    t = Snapshot(spark, tables_dir)
    chosen = t.workspaces if namespaces is None else WK.in_namespaces(t.workspaces, namespaces)
    agenda = WK.archive_agenda(chosen, tag, destination)
    status = T.move_status(agenda, t.objects, t.copy_log).persist()
    W.write_table(T.move_summary(agenda, status), f"{out_dir}/status")
    W.write_manifest(status.where("status <> 'done'"), f"{out_dir}/to_copy", ["source", "destination"],
                     partition_by=["log_name"])
    W.write_manifest(status.where("status = 'done'"), f"{out_dir}/removable", ["source"], partition_by=["log_name"])
    status.unpersist()


def write_referenced_restores(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the restore list of referenced files: ``source,destination`` lines."""
    W.write_manifest(restore_referenced_files(spark, tables_dir), out_dir, ["source", "destination"])


def write_archive_manifests(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One headerless ``source,destination`` manifest per agenda bucket."""
    plan = plan_archive_copies(spark, tables_dir)
    W.write_manifest(plan, out_dir, ["source", "destination"], partition_by=["log_name"])


def write_copy_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Per-log figures, the removable sources per log, and restore lists per log."""
    log = Snapshot(spark, tables_dir).copy_log
    W.write_table(T.copy_summary(log), f"{out_dir}/summary")
    W.write_manifest(T.copied_sources(log), f"{out_dir}/copied_sources", ["source"],
                     partition_by=["log_name"])
    W.write_manifest(T.plan_restore_from_copy_log(log), f"{out_dir}/restore",
                     ["source", "destination"], partition_by=["log_name"])


# Reference SQL (DuckDB dialect) over the snapshot tables as views of the same
# names; the tests compare each job with it.

COPY_LOG_SUMMARY_SQL = """
SELECT log_name,
       count(*) AS n_files_attempted,
       count(*) FILTER (WHERE result = 'OK') AS n_files_success,
       coalesce(sum(source_size), 0) AS bytes_attempted,
       coalesce(sum(bytes_transferred) FILTER (WHERE result = 'OK'), 0) AS bytes_success,
       coalesce(sum(source_size), 0) / 1073741824.0 AS gib_attempted,
       coalesce(sum(bytes_transferred) FILTER (WHERE result = 'OK'), 0) / 1073741824.0
           AS gib_success,
       count(*) FILTER (WHERE result = 'OK') = count(*) AS all_files_succeeded,
       coalesce(sum(bytes_transferred) FILTER (WHERE result = 'OK'), 0)
           = coalesce(sum(source_size), 0) AS all_bytes_succeeded
FROM copy_log GROUP BY log_name
"""

COPIED_SOURCES_SQL = "SELECT log_name, source FROM copy_log WHERE result = 'OK'"

RESTORE_PLAN_FROM_LOG_SQL = """
SELECT log_name, destination AS source, source AS destination FROM copy_log
"""

RETRY_FAILED_COPIES_SQL = """
WITH g AS (
  SELECT log_name, source, max(destination) AS destination, count(*) AS n_attempts
  FROM copy_log GROUP BY log_name, source
  HAVING count(*) FILTER (WHERE result = 'OK') = 0),
l AS (
  SELECT log_name, source, result, description FROM copy_log
  QUALIFY row_number() OVER (PARTITION BY log_name, source
                             ORDER BY start_time DESC, end_time DESC, result DESC,
                                      description DESC) = 1)
SELECT g.log_name, g.source, g.destination, g.n_attempts,
       l.result AS last_result, l.description AS last_description
FROM g JOIN l USING (log_name, source)
"""

COPY_VERIFICATION_SQL = """
WITH scope AS (
  SELECT DISTINCT split_part(substr(source, 6), '/', 1) AS bucket_name FROM copy_log
  WHERE starts_with(source, 'gs://') AND strpos(substr(source, 6), '/') > 0),
objs AS (
  SELECT DISTINCT ON (path) bucket_name, path, size_bytes FROM objects
  WHERE bucket_name IN (SELECT bucket_name FROM scope)),
per AS (
  SELECT source, count(*) AS n, bool_or(result = 'OK') AS ok FROM copy_log GROUP BY source),
m AS (
  SELECT o.path, bool_or(c.result = 'OK' AND c.bytes_transferred = o.size_bytes) AS sm
  FROM objs o JOIN copy_log c ON c.source = o.path GROUP BY o.path)
SELECT o.bucket_name, o.path, o.size_bytes, coalesce(per.n, 0) AS n_attempts,
       CASE WHEN per.ok THEN 'copied' WHEN per.n IS NOT NULL THEN 'failed'
            ELSE 'not_attempted' END AS status,
       CASE WHEN per.ok AND o.size_bytes IS NOT NULL THEN coalesce(m.sm, false) END
           AS size_matches
FROM objs o LEFT JOIN per ON per.source = o.path LEFT JOIN m ON m.path = o.path
"""

PLAN_BUCKET_RESTORE_SQL = """
WITH u AS (SELECT DISTINCT destination AS uri FROM copy_log WHERE result = 'OK'),
p AS (
  SELECT uri, split_part(substr(uri, 6), '/', 1) AS a,
         CASE WHEN strpos(substr(uri, 6), '/') > 0
              THEN substr(substr(uri, 6), strpos(substr(uri, 6), '/') + 1) END AS after
  FROM u WHERE starts_with(uri, 'gs://'))
SELECT a AS archive_bucket, split_part(after, '/', 1) AS bucket, uri AS source,
       'gs://' || split_part(after, '/', 1) || '/' ||
       CASE WHEN strpos(after, '/') > 0 THEN substr(after, strpos(after, '/') + 1) ELSE '' END
           AS destination
FROM p WHERE after IS NOT NULL AND split_part(after, '/', 1) <> ''
"""

PLAN_BUCKET_COPY_SQL = """
SELECT DISTINCT ON (o.path) o.bucket_name AS bucket, o.path AS source,
       'gs://cold-vault-primary/' || o.bucket_name || '/'
           || substr(o.path, length(o.bucket_name) + 7) AS destination
FROM objects o WHERE o.bucket_name IN (SELECT bucket_name FROM workspaces)
"""

PLAN_BUCKET_MIRROR_SQL = """
SELECT DISTINCT ON (o.path) o.bucket_name AS bucket, o.path AS source,
       'gs://' || o.bucket_name || '-mirror/' || substr(o.path, length(o.bucket_name) + 7)
           AS destination
FROM objects o WHERE o.bucket_name IN (SELECT bucket_name FROM workspaces)
"""

PLAN_ARCHIVE_COPIES_SQL = """
WITH ag AS (
  SELECT bucket_name AS bucket, 'cold-vault-primary' AS destination, namespace, workspace_name
  FROM workspaces w
  WHERE access_level <> 'NO ACCESS'
    AND EXISTS (SELECT 1 FROM json_each(w.attributes, '$."tag:tags".items') t
                WHERE t.type = 'VARCHAR' AND t.value ->> '$' = 'archive')),
objs AS (SELECT DISTINCT ON (path) bucket_name, path FROM objects)
SELECT ag.namespace, ag.workspace_name,
       ag.bucket || '-to-' || ag.destination || '.gsutil_copy_log.csv' AS log_name,
       o.path AS source,
       'gs://' || ag.destination || '/' || ag.bucket || '/' || substr(o.path, length(ag.bucket) + 7)
           AS destination
FROM ag JOIN objs o ON o.bucket_name = ag.bucket
WHERE starts_with(o.path, 'gs://' || ag.bucket || '/')
"""

ARCHIVE_MOVE_STATUS_SQL = f"""
WITH plan AS ({PLAN_ARCHIVE_COPIES_SQL}),
tried AS (SELECT source, destination, bool_or(result = 'OK') AS ok FROM copy_log GROUP BY ALL),
status AS (SELECT p.namespace, p.workspace_name, t.ok, o.size_bytes
           FROM plan p LEFT JOIN tried t USING (source, destination)
           JOIN (SELECT DISTINCT path, size_bytes FROM objects) o ON o.path = p.source)
SELECT a.namespace, a.workspace_name, a.bucket, count(s.namespace) AS n_planned,
       count(*) FILTER (WHERE s.ok) AS n_done, count(*) FILTER (WHERE NOT s.ok) AS n_failed,
       count(s.namespace) FILTER (WHERE s.ok IS NULL) AS n_open,
       coalesce(sum(s.size_bytes), 0) AS bytes_planned,
       coalesce(sum(s.size_bytes) FILTER (WHERE s.ok), 0) AS bytes_done,
       count(*) FILTER (WHERE s.ok) = count(s.namespace) AS complete
FROM ({ARCHIVE_AGENDA_SQL}) a LEFT JOIN status s USING (namespace, workspace_name)
GROUP BY a.namespace, a.workspace_name, a.bucket
"""

RESTORE_REFERENCED_FILES_SQL = f"""
WITH pairs AS (SELECT source, destination, max(source_size) AS size_bytes FROM copy_log
               WHERE result = 'OK' GROUP BY ALL),
arrived AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY source ORDER BY destination DESC) = 1),
named AS (SELECT path, count(*) AS n_references FROM ({WORKSPACE_REFERENCES_SQL}) GROUP BY path)
SELECT a.destination AS source, a.source AS destination, a.size_bytes, n.n_references,
       a.size_bytes / 1073741824.0 * 0.05 AS retrieval_fee
FROM arrived a JOIN named n ON n.path = a.source
"""

# Reads of the year before the snapshot, and mentions in other workspaces.
ARCHIVE_MOVE_IMPACT_SQL = f"""
WITH files AS (SELECT namespace, workspace_name, source AS path FROM ({PLAN_ARCHIVE_COPIES_SQL})),
reads AS (
  SELECT f.namespace, f.workspace_name, lower(r.requester) AS person, count(DISTINCT path) AS n_files_read,
         max(r.read_time) AS last_read
  FROM files f JOIN object_reads r USING (path)
  WHERE r.requester IS NOT NULL AND r.status IN (200, 206)
    AND r.read_time >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND r.read_time < TIMESTAMPTZ '2025-01-15 00:00:00+00'
  GROUP BY ALL),
mentions AS (
  SELECT f.namespace, f.workspace_name, lower(w.created_by) AS person, count(*) AS n_mentions,
         count(DISTINCT w.workspace_id) AS n_workspaces
  FROM files f JOIN ({WORKSPACE_REFERENCES_SQL}) m USING (path)
  JOIN workspaces w ON w.namespace = m.namespace AND w.workspace_name = m.workspace_name
  WHERE w.namespace <> f.namespace OR w.workspace_name <> f.workspace_name
  GROUP BY ALL)
SELECT namespace, workspace_name, a.bucket, person, coalesce(n_files_read, 0) AS n_files_read, last_read,
       coalesce(n_mentions, 0) AS n_mentions, coalesce(n_workspaces, 0) AS n_workspaces
FROM reads FULL JOIN mentions USING (namespace, workspace_name, person)
JOIN ({ARCHIVE_AGENDA_SQL}) a USING (namespace, workspace_name)
"""
