"""Whom moving a bucket to the archive affects: those who read its files, and those whose metadata names them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions import paths as P
from stowage.operators.access import reads_of_year
from stowage.operators.transfers import plan_archive

WS = ["namespace", "workspace_name"]


def move_impact(agenda: DataFrame, objects: DataFrame, object_reads: DataFrame, references: DataFrame,
                workspaces: DataFrame, until: str) -> DataFrame:
    """One row per agenda bucket and person, with what they read or mention there.

    Reads count if they were answered in the year before ``until`` and name a requester.  A
    mention in another workspace is its creator's.  People are e-mail addresses in lower case.

    Reads and mentions shrink to one row per file and person before they meet the listing.  A
    workspace's mentions of its own bucket, nearly all there are, go before that.
    """
    reads = reads_of_year(object_reads, until).groupBy("path", F.lower("requester").alias("person")).agg(
        F.max("read_time").alias("last_read"))
    own = workspaces.select(*WS, "bucket_name", F.lower("created_by").alias("person"))
    mentions = (references.select(*WS, "path").join(own, WS).where(~P.under_root("path", "bucket_name"))
                .groupBy("path", "person", F.struct(*WS).alias("mentioned_in")).agg(F.count(F.lit(1)).alias("n_mentions")))
    uses = reads.unionByName(mentions, allowMissingColumns=True).where("person is not null")
    files = plan_archive(agenda, objects).select(*WS, F.col("source").alias("path"))
    people = files.join(uses, "path").groupBy(*WS, "person").agg(
        F.count("last_read").alias("n_files_read"), F.max("last_read").alias("last_read"),
        F.coalesce(F.sum("n_mentions"), F.lit(0)).alias("n_mentions"),
        F.count_distinct("mentioned_in").alias("n_workspaces"))
    return agenda.select(*WS, "bucket").join(people, WS)
