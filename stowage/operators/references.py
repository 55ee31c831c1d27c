"""Storage URIs named by workspace attributes and metadata-table rows.

A reference is one mention of a ``gs://`` string.  Workspace-level attributes
count only when the value is such a string itself (keys ``description`` and
``tag:tags`` excluded); entity attributes follow the value rules of
``functions.attributes.value_uris``.  Entity keys that equal a table name of
the same workspace are links to other rows, so they are skipped by default;
``protect_all`` keeps them (and workspace lists) for the safest cleanup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions import attributes as A
from stowage.functions import paths as P

WS = ["namespace", "workspace_name"]
REF_COLUMNS = [*WS, "entity_type", "entity_name", "attribute", "path"]
WORKSPACE_ENTITY_TYPE = "workspace data"
WORKSPACE_SKIPPED_KEYS = ["description", A.TAGS_KEY]
ENTITY_KEY = [*WS, "entity_type", "entity_name"]


def distinct_entities(entities: DataFrame) -> DataFrame:
    """Entity rows equal in workspace, type and name are copies: keep one.

    Copies agree in every column, so whole rows are de-duplicated, which plans
    as a hash aggregate rather than a sort.
    """
    return entities.distinct()


def entity_types(entities: DataFrame) -> DataFrame:
    """Table names per workspace with their row counts (distinct names).

    Types compare case-sensitively, rows with empty attributes count.
    """
    return (entities.select(*ENTITY_KEY).distinct()
            .groupBy(*WS, "entity_type").agg(F.count(F.lit(1)).alias("n_entities")))


def workspace_type_sets(entities: DataFrame) -> DataFrame:
    """One row per workspace with the set of its table names."""
    return (entities.select(*WS, "entity_type").distinct()
            .groupBy(*WS).agg(F.collect_set("entity_type").alias("types")))


def workspace_cells(workspaces: DataFrame) -> DataFrame:
    """Workspace attributes as (workspace, key, value variant) rows."""
    return (workspaces
            .select(*WS, F.explode(A.attribute_map("attributes")).alias("attribute", "value")))


def entity_cells(entities: DataFrame, with_types: bool = False) -> DataFrame:
    """Distinct entity rows exploded to (entity, key, value variant).

    With ``with_types`` each cell also carries ``is_link_key``: the key equals a
    table name of the same workspace.
    """
    rows = distinct_entities(entities)
    if with_types:
        # One small row per workspace; broadcast at run time when it fits.
        rows = rows.join(workspace_type_sets(entities), WS)
    cells = rows.select(*ENTITY_KEY, *(["types"] if with_types else []),
                        F.explode(A.attribute_map("attributes")).alias("attribute", "value"))
    if with_types:
        cells = cells.withColumn("is_link_key", F.array_contains("types", F.col("attribute"))) \
            .drop("types")
    return cells


def workspace_attribute_references(workspaces: DataFrame) -> DataFrame:
    """Workspace attributes whose value is a single ``gs://`` string."""
    cells = workspace_cells(workspaces).where(~F.col("attribute").isin(WORKSPACE_SKIPPED_KEYS))
    return (cells.select(*WS, F.lit(WORKSPACE_ENTITY_TYPE).alias("entity_type"),
                         F.lit(None).cast("string").alias("entity_name"),
                         "attribute", A.direct_uri("value").alias("path"))
            .where(F.col("path").isNotNull()))


def entity_attribute_references(entities: DataFrame, skip_link_keys: bool = True) -> DataFrame:
    """One row per ``gs://`` string in entity attributes, repeats kept.

    Keys equal to a table name of the workspace are skipped unless
    ``skip_link_keys`` is False.  An unknown ``itemsType`` fails the job.
    """
    cells = entity_cells(entities, with_types=skip_link_keys)
    if skip_link_keys:
        cells = cells.where(~F.col("is_link_key"))
    cells = A.with_list_leaves(cells, "value")
    return cells.select(*ENTITY_KEY, "attribute",
                        F.explode(A.value_uris("value", "leaves")).alias("path"))


def workspace_all_references(workspaces: DataFrame) -> DataFrame:
    """Workspace attributes read with the entity value rules (lists included)."""
    cells = workspace_cells(workspaces).where(~F.col("attribute").isin(WORKSPACE_SKIPPED_KEYS))
    cells = A.with_list_leaves(cells, "value")
    return cells.select(*WS, F.lit(WORKSPACE_ENTITY_TYPE).alias("entity_type"),
                        F.lit(None).cast("string").alias("entity_name"), "attribute",
                        F.explode(A.value_uris("value", "leaves")).alias("path"))


def all_references(workspaces: DataFrame, entities: DataFrame,
                   protect_all: bool = False) -> DataFrame:
    """Every mention of a storage URI by a workspace or its metadata rows.

    By default list-valued workspace attributes and entity keys named like a
    table are ignored, so files they name can be nominated for removal;
    ``protect_all=True`` extracts them too.
    """
    if protect_all:
        ws_refs = workspace_all_references(workspaces)
        ent_refs = entity_attribute_references(entities, skip_link_keys=False)
    else:
        ws_refs = workspace_attribute_references(workspaces)
        ent_refs = entity_attribute_references(entities, skip_link_keys=True)
    return ws_refs.unionByName(ent_refs)


def link_attribute_cells(entities: DataFrame) -> DataFrame:
    """Entity attributes skipped as links: the key names a table of the workspace."""
    return (entity_cells(entities, with_types=True).where("is_link_key")
            .select(*ENTITY_KEY, "attribute"))


def flatten_attribute_lists(workspaces: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per leaf of every list-valued top-level attribute.

    ``position`` numbers leaves depth-first, left to right, from 0.
    """
    ws = workspace_cells(workspaces).select(
        *WS, F.lit(WORKSPACE_ENTITY_TYPE).alias("entity_type"),
        F.lit(None).cast("string").alias("entity_name"), "attribute", "value")
    ent = entity_cells(entities).select(*ENTITY_KEY, "attribute", "value")
    cells = A.with_list_leaves(ws.unionByName(ent), "value")
    leaves = cells.select(*ENTITY_KEY, "attribute",
                          F.posexplode("leaves").alias("position", "leaf"))
    return leaves.select(*ENTITY_KEY, "attribute", F.col("position").cast("int"),
                         A.variant_kind("leaf").alias("leaf_kind"),
                         F.when(A.is_string("leaf"), A.as_string("leaf")).alias("leaf_text"))


def referenced_paths(references: DataFrame) -> DataFrame:
    """Distinct referenced paths across all workspaces."""
    return references.select("path").distinct()


def with_target_workspace(references: DataFrame, workspaces: DataFrame) -> DataFrame:
    """References that point into some workspace's bucket, with that workspace."""
    targets = workspaces.select(F.col("bucket_name").alias("target_bucket"),
                                F.col("namespace").alias("target_namespace"),
                                F.col("workspace_name").alias("target_workspace_name"))
    refs = references.withColumn("_bucket", P.uri_bucket("path")) \
        .where(P.uri_rel("path").isNotNull())
    return refs.join(targets, refs["_bucket"] == targets["target_bucket"]).drop("_bucket")


def listed_flag(df: DataFrame, objects: DataFrame, name: str = "listed") -> DataFrame:
    """Add ``name``: the path equals some listed object's path."""
    listed = objects.select("path").distinct().withColumn(name, F.lit(True))
    return df.join(listed, "path", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def broken_references(references: DataFrame, workspaces: DataFrame,
                      objects: DataFrame) -> DataFrame:
    """Entity or workspace references into a workspace bucket that no object matches."""
    refs = with_target_workspace(references, workspaces)
    listed = objects.select("path").distinct()
    return refs.join(listed, "path", "left_anti").select(*REF_COLUMNS, "target_bucket")


def cross_workspace_references(references: DataFrame, workspaces: DataFrame,
                               objects: DataFrame) -> DataFrame:
    """References into another workspace's bucket, and whether the target is listed."""
    refs = with_target_workspace(references, workspaces).where(
        (F.col("target_namespace") != F.col("namespace"))
        | (F.col("target_workspace_name") != F.col("workspace_name")))
    refs = listed_flag(refs, objects, "target_listed")
    return refs.select(*REF_COLUMNS, "target_namespace", "target_workspace_name",
                       "target_listed")


def file_size_lookup(references: DataFrame, objects: DataFrame) -> DataFrame:
    """Size of every distinct referenced path; NULL when unlisted or unknown."""
    objs = objects.select("path", "size_bytes").dropDuplicates(["path"]) \
        .withColumn("listed", F.lit(True))
    return (referenced_paths(references).join(objs, "path", "left")
            .select("path", F.coalesce("listed", F.lit(False)).alias("listed"), "size_bytes"))


def unreferenced_anywhere(objects: DataFrame, references: DataFrame) -> DataFrame:
    """Listed paths that no workspace mentions at all."""
    return objects.select("path").distinct().join(referenced_paths(references), "path",
                                                  "left_anti")


def referenced_and_listed(objects: DataFrame, references: DataFrame) -> DataFrame:
    """Paths that are both listed and mentioned somewhere."""
    return objects.select("path").distinct().join(referenced_paths(references), "path",
                                                  "left_semi")
