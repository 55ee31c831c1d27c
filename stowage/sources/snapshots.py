"""Snapshot tables, one Parquet dataset per table in a folder.

``Snapshot(spark, root)`` reads ``{root}/{name}.parquet`` lazily and projects
only the columns each job needs, so scans prune columns and push filters down.
The tables and their grain:

* ``workspaces``: one row per workspace (``namespace``, ``workspace_name``),
  its ``bucket_name`` and its attributes as JSON text;
* ``entities``: rows of the workspaces' metadata tables, attributes as JSON;
* ``submissions``: workflow submissions per workspace;
* ``objects``: the bucket listings, one row per stored file;
* ``copy_log``: one row per copy attempt of archive moves;
* ``bucket_usage``, ``bucket_locations``: bucket lookups (failures missing);
* ``export_requests``: requested metadata-table exports;
* ``object_reads``: logged read requests of stored files, some delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WS = ["namespace", "workspace_name"]

SCHEMAS = {
    "workspaces": "workspace_id string, namespace string, workspace_name string, "
                  "bucket_name string, access_level string, created_by string, "
                  "created_date string, last_modified string, attributes string",
    "entities": "namespace string, workspace_name string, entity_type string, "
                "entity_name string, attributes string",
    "submissions": "submission_id string, namespace string, workspace_name string, "
                   "submission_date timestamp, status string, submitter string, "
                   "method_configuration string",
    "objects": "bucket_name string, path string, size_bytes bigint, generation bigint, "
               "time_created timestamp, storage_class string, md5_hash string",
    "copy_log": "log_name string, source string, destination string, start_time timestamp, "
                "end_time timestamp, md5 string, upload_id string, source_size bigint, "
                "bytes_transferred bigint, result string, description string",
    "bucket_usage": "namespace string, workspace_name string, usage_bytes bigint, "
                    "last_updated timestamp",
    "bucket_locations": "bucket_name string, location_type string, location string",
    "export_requests": "namespace string, workspace_name string, entity_type string",
    "object_reads": "read_id bigint, bucket_name string, path string, read_time timestamp, "
                    "status int, bytes_sent bigint, requester string",
}


def as_pattern(path: str) -> str:
    """A pattern that only ``path`` fits: a stream then reads it as a file or as a folder of files."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}"


class Snapshot:
    """Lazy access to the snapshot tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema (no inference)."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
