"""Metadata tables as the platform downloads them, and exports in that form.

A table downloads as one UTF-8 TSV with a header, its first column naming
the entity.  Set tables (type names containing ``_set``) download as a zip
whose member ``{type}_entity.tsv`` holds the table; other members are
ignored.  Exports are written back in the same wide form, one table per
workspace and type, one column per attribute key.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.sources.headers import read_by_header

# The unzip step runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG_SCHEMA = "file string, entity_name string, attribute string, value string"


def read_entity_table(spark: SparkSession, path: str) -> DataFrame:
    """One wide TSV (or a folder of them): every column as text, by name.

    Tables of one folder may have different columns, or the same in another order.
    """
    return read_by_header(spark, path, sep="\t", ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False).drop("file_name")


def _unzip_member(entity_type: str):
    member = f"{entity_type}_entity.tsv"

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    if member not in archive.namelist():
                        continue
                    text = archive.read(member).decode("utf-8")
                lines = text.split("\n")
                header = lines[0].rstrip("\r").split("\t")
                for line in lines[1:]:
                    line = line.rstrip("\r")
                    if not line:
                        continue
                    cells = line.split("\t")
                    for key, value in zip(header[1:], cells[1:]):
                        rows.append((name, cells[0], key, value))
            yield pd.DataFrame(rows, columns=["file", "entity_name", "attribute", "value"])
    return unzip


def read_entity_set_zips(spark: SparkSession, path: str, entity_type: str) -> DataFrame:
    """Set tables from downloaded zips, in long form (file, entity, key, value).

    Each zip is one row read by the binary file source and expanded in a
    worker; long form keeps the schema fixed whatever columns a table has.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return files.select("path", "content").mapInPandas(_unzip_member(entity_type), LONG_SCHEMA)


def tsv_escape(c) -> F.Column:
    """Escape backslash, tab, line feed and carriage return as ``\\``, ``\\t``, ``\\n``, ``\\r``."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\t"), F.lit("\\t"))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))


def write_entity_tables(long_rows: DataFrame, out: str) -> None:
    """Write exported tables wide: one TSV per workspace and type, a column per key.

    ``long_rows`` has ``namespace, workspace_name, entity_type, entity_name,
    attribute, value`` (``export_entity_tables``).  Each table's key list is a
    small per-table aggregate; every entity row is then laid out against it on
    its own, so no table is ever gathered in memory.  The header sorts first.
    Tabs, line breaks and backslashes inside cells are escaped (``tsv_escape``)
    so every entity stays one line.
    """
    table = ["namespace", "workspace_name", "entity_type"]
    cells = long_rows.where(F.col("attribute").isNotNull())
    keys = (cells.select(*table, "attribute").distinct().groupBy(*table)
            .agg(F.array_sort(F.collect_list("attribute")).alias("keys")))
    per_entity = (long_rows.groupBy(*table, "entity_name").agg(F.map_from_entries(
        F.filter(F.collect_list(F.struct("attribute", "value")),
                 lambda e: e["attribute"].isNotNull())).alias("cells")))
    rows = per_entity.join(keys, table, "left").withColumn(
        "keys", F.coalesce("keys", F.array().cast("array<string>")))
    def cell(k):
        return tsv_escape(F.coalesce(F.element_at("cells", k), F.lit("")))

    line = F.concat_ws("\t", tsv_escape(F.col("entity_name")),
                       F.concat_ws("\t", F.transform("keys", cell)))
    body = rows.select(*table, F.lit(1).alias("_order"), F.col("entity_name").alias("_name"),
                       line.alias("value"))
    tables = rows.select(*table, "keys").distinct()
    header = tables.select(*table, F.lit(0).alias("_order"), F.lit("").alias("_name"),
                           F.concat_ws("\t", F.concat(F.lit("entity:"), F.col("entity_type"),
                                                       F.lit("_id")), F.col("keys")).alias("value"))
    lines = header.unionByName(body).repartition(*table) \
        .sortWithinPartitions(*table, "_order", "_name")
    (lines.select(*table, "value").write.mode("overwrite").partitionBy(*table)
     .option("encoding", "UTF-8").text(out))
