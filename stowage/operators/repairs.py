"""Where did the files behind broken references go?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.transfers import moved_files

# Paths that share only a file name are no sign of a move.
LEAST_SHARED = 2


def _endings(path: Column) -> Column:
    """The last two, three ... parts of a path, down to all of them, as structs of number and text."""
    parts = F.split(path, "/")
    numbers = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda n: n >= LEAST_SHARED)
    return F.transform(numbers, lambda n: F.struct(n.alias("shared_parts"), F.array_join(F.slice(parts, -n, n), "/").alias("ending")))


def find_repairs(broken: DataFrame, objects: DataFrame, copy_log: DataFrame) -> DataFrame:
    """One row per broken path with its most likely new place.

    A successful copy in a log names the place (``found_by`` is ``log``).  Otherwise the
    listed files that share the longest end of the path, folder by folder, are candidates;
    a single one is taken (``path``), several are only counted.

    Files never meet in pairs: each ending is looked up in a table of how many files have it
    and, if one, which.  So common names such as ``stdout`` cost no more than rare ones.
    """
    wanted = broken.groupBy("path").agg(F.count(F.lit(1)).alias("n_references"))
    known = wanted.join(moved_files(copy_log).withColumnRenamed("source", "path"), "path", "left")
    lost = known.where("new_place is null").select("path")
    asked = lost.select("path", F.inline(_endings(F.col("path"))))

    # Only files with the name and folder of a lost one can be candidates.
    names = asked.where(F.col("shared_parts") == LEAST_SHARED).select(F.col("ending").alias("name")).distinct()
    near = (objects.select("path").distinct().withColumn("name", F.substring_index("path", "/", -LEAST_SHARED))
            .join(names, "name", "left_semi"))
    listed = near.select("path", F.inline(_endings(F.col("path")))).groupBy("shared_parts", "ending").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("path").alias("candidate"))
    best = F.max(F.struct("shared_parts", "n_candidates", "candidate")).alias("best")
    found = asked.join(listed, ["shared_parts", "ending"]).groupBy("path").agg(best).select("path", "best.*")

    by_log, single = F.col("new_place").isNotNull(), F.col("n_candidates") == 1
    return known.join(found, "path", "left").select(
        "path", "n_references", F.when(by_log, F.col("new_place")).when(single, F.col("candidate")).alias("new_path"),
        F.when(by_log, "log").when(single, "path").alias("found_by"),
        F.when(~by_log, F.coalesce("shared_parts", F.lit(0))).cast("int").alias("shared_parts"),
        F.when(~by_log, F.coalesce("n_candidates", F.lit(0))).cast("bigint").alias("n_candidates"))
