"""Places of rows within their group, also where one group holds much of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.session import work_dir

_PART = "_range_part"


def with_places(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the row's place in its group by ``order``, gapless from 0.

    Rows are dealt out by ranges of group and order, so that a large group spreads over
    many tasks, and written.  A row's place is its place within its range plus the rows of
    its group in earlier ranges.  Only a range's first group can have begun earlier, so at
    most one such count for each range is broadcast.  Nulls come first; ``group`` must not
    be null.  Rows that agree in group and order are numbered in any order.
    """
    path = work_dir(rows.sparkSession, "places")
    rows.repartitionByRange(group, *order).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    dealt = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(group, _PART).count().withColumn("_before", F.sum("count").over(earlier))
              .where("_before > 0").drop("count"))
    within = Window.partitionBy(group, _PART).orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(within).cast("long") - 1)
    placed = numbered.join(F.broadcast(before), [group, _PART], "left")
    return placed.select(*rows.columns, (F.col(name) + F.coalesce("_before", F.lit(0))).alias(name))
