"""Estimates: missing object sizes, storage growth, and the merged inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators import forecasting as FC
from stowage.operators import inventory as I
from stowage.session import work_dir
from stowage.sources import inventory_table as IT
from stowage.sources.snapshots import Snapshot

# The listing snapshot was taken on this day; forecasts start from it.
SNAPSHOT_TIME = "2025-01-15T00:00:00Z"


def object_size_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sizes for listed objects whose size lookup failed."""
    t = Snapshot(spark, tables_dir)
    ws_objects = I.workspace_objects(t.objects, t.workspaces)
    return FC.impute_sizes(ws_objects)


def storage_growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workspace's stored bytes six months after the snapshot."""
    t = Snapshot(spark, tables_dir)
    ws_objects = I.workspace_objects(t.objects, t.workspaces, ("size_bytes", "time_created"))
    return FC.growth_forecast(ws_objects, t.bucket_usage, SNAPSHOT_TIME, months_ahead=6)


def object_inventory_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the listing snapshot into a fresh inventory and return its current state."""
    root = work_dir(spark, "object-inventory")
    IT.merge_listing(spark, root, Snapshot(spark, tables_dir).objects)
    return IT.read_inventory(spark, root)
