"""Whether the files of sample sets are in place for an analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions import paths as P
from stowage.operators.inventory import distinct_objects
from stowage.operators.transfers import OK

SET_KEY = ["namespace", "workspace_name", "set_type", "set_name"]


def cohort_files(set_files: DataFrame, objects: DataFrame, copy_log: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Each file of each set with its ``state``, and where an archived one is now.

    * ``present``: the listing holds the path;
    * ``archived``: it doesn't, but the file was copied, to ``archived_at``;
    * ``external``: neither, and no workspace owns the bucket, so nobody can check;
    * ``missing``: all others.

    Of several copies the greatest destination and the greatest size count.  The other tables
    are brought to one row per path first, so a file that many sets share multiplies nothing.
    """
    listed = distinct_objects(objects.select("path")).withColumn("listed", F.lit(True))
    copies = copy_log.where(F.col("result") == OK).groupBy(F.col("source").alias("path")).agg(
        F.max("destination").alias("archived_at"), F.max("source_size").alias("size_bytes"))
    # The path stands in where there is no bucket, so that such rows spread evenly.
    bucket = F.coalesce(F.when(P.uri_rel("path").isNotNull(), P.uri_bucket("path")), "path")
    owned = workspaces.select("bucket_name").distinct().withColumn("owned", F.lit(True))
    state = (F.when(F.col("listed"), "present").when(F.col("archived_at").isNotNull(), "archived")
             .when(F.col("owned"), "missing").otherwise("external"))
    found = (set_files.select(*SET_KEY, "path").distinct().join(listed, "path", "left").join(copies, "path", "left")
             .withColumn("bucket_name", bucket).join(owned, "bucket_name", "left").withColumn("state", state))
    archived = F.col("state") == "archived"
    return found.select(*SET_KEY, "path", "state", F.when(archived, F.col("archived_at")).alias("archived_at"),
                        F.when(archived, F.col("size_bytes")).alias("size_bytes"))


def readiness(files: DataFrame, price_per_gib: float) -> DataFrame:
    """Per set: files in each state, what bringing the archived ones back takes, and whether all are in place.

    External files don't hold a set back.
    """
    states = ("present", "archived", "external", "missing")
    counts = files.groupBy(*SET_KEY).agg(
        F.count(F.lit(1)).alias("n_files"), *[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in states],
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("restore_bytes"))
    return counts.withColumns({"retrieval_fee": F.col("restore_bytes") / 2 ** 30 * price_per_gib,
                               "ready": (F.col("n_archived") == 0) & (F.col("n_missing") == 0)})
