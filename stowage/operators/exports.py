"""Metadata-table exports: check requests, export long form, plan column fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions import attributes as A
from stowage.functions import paths as P
from stowage.operators.references import ENTITY_KEY, distinct_entities

WS = ["namespace", "workspace_name"]


def check_export_requests(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Each distinct request, whether the table exists, and the tables that do.

    Unknown types are flagged rather than failing the job.  Types compare
    exactly (case and blanks matter); ``available_types`` is sorted by code point.
    """
    types = (entities.select(*WS, "entity_type").distinct().groupBy(*WS)
             .agg(F.array_sort(F.collect_list("entity_type")).alias("available_types")))
    reqs = requests.select(*WS, "entity_type").distinct()
    out = reqs.join(types, WS, "left")
    available = F.coalesce(F.col("available_types"), F.array().cast("array<string>"))
    return out.select(*WS, "entity_type",
                      F.array_contains(available, F.col("entity_type")).alias("found"),
                      available.alias("available_types"))


def export_entity_tables(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Requested tables in long form: one row per entity and top-level key.

    Strings are kept as they are, null stays NULL, other values become compact
    JSON with keys in their original order.  Entities with no attributes give
    one row with NULL attribute and value.
    """
    found = check_export_requests(requests, entities).where("found").select(*WS, "entity_type")
    rows = distinct_entities(entities).join(found, [*WS, "entity_type"], "left_semi")
    return rows.select(*ENTITY_KEY, F.explode_outer(A.attribute_text_map("attributes"))
                       .alias("attribute", "value"))


def column_fetch_plan(entities: DataFrame, entity_type: str, column: str) -> DataFrame:
    """Plan downloading the files of one column into a folder named after it.

    One row per distinct entity of ``entity_type`` whose ``column`` holds a
    ``gs://`` string: destination ``{column}/{basename}``.  ``collides`` marks
    destinations that another distinct source of the workspace also uses.
    """
    rows = distinct_entities(entities.where(F.col("entity_type") == entity_type))
    value = F.try_element_at(A.attribute_map("attributes"), F.lit(column))
    plan = rows.select(*WS, "entity_name", A.direct_uri(value).alias("source")) \
        .where(F.col("source").isNotNull()) \
        .withColumn("destination", F.concat(F.lit(f"{column}/"), P.basename("source")))
    clashes = (plan.select(*WS, "destination", "source").distinct()
               .groupBy(*WS, "destination").agg(F.count(F.lit(1)).alias("_n")))
    return plan.join(clashes, [*WS, "destination"]).select(
        *WS, "entity_name", "source", "destination", (F.col("_n") > 1).alias("collides"))
