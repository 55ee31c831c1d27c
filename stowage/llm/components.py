"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id reachable, for every id in ``a`` or ``b``.

    Each pass hands labels to neighbours and then follows labels to their own labels, so
    even long chains take few passes.  Labels are written after each one: lost executors
    cost a pass at most.  Labels only ever fall, so an unchanged sum ends the search.
    """
    spark = edges.sparkSession
    path = work_dir(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    ways = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    ways = written(ways, "edges")
    labels = written(ways.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "0")
    total, before, number = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0], None, 0
    while total != before:
        number += 1
        handed = ways.join(labels.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "label")
        lower = labels.union(handed).groupBy("id").agg(F.min("label").alias("label"))
        onward = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        jumped = lower.join(onward, "label", "left").select("id", F.least("label", "further").alias("label"))
        labels = written(jumped, str(number))
        before, total = total, labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    return labels
