"""What a cleanup really removed, by the bucket listings before and after it.

Deleted files don't come back, so each file is checked by itself: approved ones should be
gone and all others should still be there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WS = ["namespace", "workspace_name"]


def cleanup_outcomes(before: DataFrame, after: DataFrame, approved: DataFrame, workspaces: DataFrame,
                     references: DataFrame) -> DataFrame:
    """Every file of a workspace that was approved for removal or is gone, with its ``outcome``.

    * ``removed``: approved, listed ``before`` and gone ``after``;
    * ``left``: approved and listed ``after``;
    * ``lost``: never approved, but gone.

    ``approved`` and ``references`` need a ``path``; ``n_references`` counts the rows of the
    latter.  Repeated lines of listings and of the approved list change nothing.  All inputs
    are stacked and grouped by path, so that the listings are dealt out once.
    """
    def stacked(rows: DataFrame, kind: str) -> DataFrame:
        given = [F.col(c) if c in rows.columns and kind in ("before", "after") else F.lit(None).cast(t).alias(c)
                 for c, t in (("bucket_name", "string"), ("size_bytes", "bigint"))]
        return rows.where("path is not null").select("path", *given, F.lit(kind).alias("kind"))

    rows = stacked(before, "before")
    for more, kind in ((after, "after"), (approved, "approved"), (references, "reference")):
        rows = rows.union(stacked(more, kind))

    def of(kind: str):
        return F.col("kind") == kind

    files = rows.groupBy("path").agg(
        F.max("bucket_name").alias("bucket_name"), F.max(F.when(of("before"), F.col("size_bytes"))).alias("size_bytes"),
        F.bool_or(of("before")).alias("before"), F.bool_or(of("after")).alias("after"),
        F.bool_or(of("approved")).alias("approved"), F.count_if(of("reference")).alias("n_references"))
    outcome = (F.when(F.col("approved") & F.col("after"), "left")
               .when(F.col("before") & ~F.col("after"), F.when(F.col("approved"), "removed").otherwise("lost")))
    return (files.withColumn("outcome", outcome).where("outcome is not null")
            .join(workspaces.select(*WS, "bucket_name"), "bucket_name")
            .select(*WS, "path", "size_bytes", "outcome", "n_references"))


def unexpected(outcomes: DataFrame) -> DataFrame:
    """Files that aren't as they should be: left behind, or lost without approval."""
    return outcomes.where(F.col("outcome") != "removed")


def removal_totals(outcomes: DataFrame) -> DataFrame:
    """Per workspace: files that are really gone, their known bytes, and how many were left or lost."""
    gone = F.col("outcome") != "left"
    return outcomes.groupBy(*WS).agg(
        F.count_if(gone).alias("n_gone"), F.coalesce(F.sum(F.when(gone, F.col("size_bytes"))), F.lit(0)).alias("bytes_gone"),
        F.count_if(gone & F.col("size_bytes").isNull()).alias("n_unknown_size"),
        F.count_if(F.col("outcome") == "left").alias("n_left"), F.count_if(F.col("outcome") == "lost").alias("n_lost"))
