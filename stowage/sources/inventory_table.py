"""A persistent object inventory: one current row per path, merged from listings.

Listing snapshots arrive in batches, in any order.  Each merge writes a new
version folder ``v=<n>`` holding, for every path, the row with the greatest
generation among the previous version and the batch; readers take the newest
version whose write committed (``_SUCCESS``).  Replaying a batch therefore
changes nothing, and a merge that dies half-way leaves the previous version
current.  Old versions stay in place for audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators.inventory import latest_versions

INVENTORY_COLUMNS = ["bucket_name", "path", "size_bytes", "generation", "time_created",
                     "storage_class", "md5_hash"]


def _filesystem(root: str):
    from pyarrow import fs as pafs

    uri = "file://" + root[len("file:"):] if root.startswith("file:") and \
        not root.startswith("file://") else root
    return pafs.FileSystem.from_uri(uri)


def committed_versions(root: str) -> list[int]:
    """Version numbers below ``root`` whose write finished."""
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(root)
    found = []
    for info in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        name = info.base_name
        if info.type == pafs.FileType.Directory and name.startswith("v="):
            marker = filesystem.get_file_info(f"{info.path}/_SUCCESS")
            if marker.type == pafs.FileType.File:
                found.append(int(name[2:]))
    return sorted(found)


def read_inventory(spark: SparkSession, root: str) -> DataFrame | None:
    """The current inventory, or None before the first merge."""
    versions = committed_versions(root)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/v={versions[-1]:08d}").select(*INVENTORY_COLUMNS)


def merge_listing(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge one listing batch into the inventory; returns the new version.

    The merge is one aggregation keyed by path (greatest generation wins), so
    it spreads evenly however the paths are spread over buckets.
    """
    current = read_inventory(spark, root)
    rows = batch.select(*INVENTORY_COLUMNS)
    if current is not None:
        rows = current.unionByName(rows)
    versions = committed_versions(root)
    version = (versions[-1] + 1) if versions else 1
    latest_versions(rows).select(*INVENTORY_COLUMNS).write.mode("overwrite") \
        .parquet(f"{root}/v={version:08d}")
    return version
