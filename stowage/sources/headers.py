"""Delimited files with a header line each, in one folder but not of one layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_by_header(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """All columns as text, by name, whatever their order or number in each file.

    Spark applies one file's header to all files that it reads at once.  So files are
    grouped by their first line, each group is read with its own header, and columns are
    put together by name; a file without a column has nulls there.  Empty files are
    skipped.  ``file_name`` names the file of each row.
    """
    lines = (spark.read.text(path)
             .select("value", F.monotonically_increasing_id().alias("line"), "_metadata.file_path",
                     F.col("_metadata.file_block_start").alias("start")).where("start = 0"))
    headers = lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    found = None
    for _, files in sorted(groups.collect()):
        rows = (spark.read.options(header=True, encoding="UTF-8", **options).csv(files)
                .select("*", F.col("_metadata.file_name").alias("file_name")))
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    if found is None:
        raise ValueError(f"no file with a header line in {path}")
    return found
