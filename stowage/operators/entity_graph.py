"""Links between metadata rows, followed transitively.

A link goes from an entity to ``(entityType, entityName)`` for every object
with both keys that is an attribute value or an item of an
``EntityReference`` list, within one workspace.  The closure is a
breadth-first search run as one join per level; each level is checkpointed so
the plan never grows with the number of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions import attributes as A
from stowage.operators.references import ENTITY_KEY, entity_cells

WS = ["namespace", "workspace_name"]
CLOSURE_COLUMNS = [*ENTITY_KEY, "target_type", "target_name", "depth"]


def entity_links(entities: DataFrame) -> DataFrame:
    """Distinct direct links (entity -> target) of distinct entity rows."""
    cells = entity_cells(entities)
    return (cells.select(*ENTITY_KEY, F.explode(A.entity_links("value")).alias("t"))
            .select(*ENTITY_KEY, "t.target_type", "t.target_name").distinct())


def link_closure(links: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Every (entity, reachable entity) pair with the fewest links between them.

    ``starts`` are the direct links of the entities to begin from, by default of all.

    Targets without an entities row have no outgoing links, so they are listed
    but not followed; an entity that reaches itself through a cycle is listed.
    Runs one join per level until a level finds no new pair.
    """
    edges = links.select(*WS, F.col("entity_type").alias("_via_type"),
                         F.col("entity_name").alias("_via_name"),
                         F.col("target_type").alias("_next_type"),
                         F.col("target_name").alias("_next_name"))
    edges = edges.checkpoint()
    frontier = (links if starts is None else starts).withColumn("depth", F.lit(1)).select(*CLOSURE_COLUMNS).checkpoint()
    levels = [frontier]
    reached = frontier
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        step = frontier.join(
            edges,
            (frontier["namespace"] == edges["namespace"])
            & (frontier["workspace_name"] == edges["workspace_name"])
            & (frontier["target_type"] == edges["_via_type"])
            & (frontier["target_name"] == edges["_via_name"]))
        step = step.select(frontier["namespace"], frontier["workspace_name"],
                           "entity_type", "entity_name",
                           F.col("_next_type").alias("target_type"),
                           F.col("_next_name").alias("target_name")).distinct()
        key = [*ENTITY_KEY, "target_type", "target_name"]
        new = step.join(reached.select(*key), key, "left_anti") \
            .withColumn("depth", F.lit(depth)).select(*CLOSURE_COLUMNS).checkpoint()
        levels.append(new)
        reached = reached.unionByName(new)
        frontier = new
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.withColumn("depth", F.col("depth").cast("int"))


def set_member_files(entities: DataFrame, entity_references: DataFrame) -> DataFrame:
    """Distinct paths referenced by each set entity or anything it reaches; only sets are followed."""
    links = entity_links(entities)
    closure = link_closure(links, links.where(F.col("entity_type").endswith("_set")))
    sets = entities.select(*ENTITY_KEY).distinct().where(F.col("entity_type").endswith("_set"))
    members = closure.select(
        *ENTITY_KEY, F.col("target_type").alias("_m_type"), F.col("target_name").alias("_m_name"))
    members = members.unionByName(sets.select(
        *ENTITY_KEY, F.col("entity_type").alias("_m_type"), F.col("entity_name").alias("_m_name")))
    refs = entity_references.select(*WS, F.col("entity_type").alias("_m_type"),
                                    F.col("entity_name").alias("_m_name"), "path").distinct()
    return (members.join(refs, [*WS, "_m_type", "_m_name"])
            .select(*WS, F.col("entity_type").alias("set_type"),
                    F.col("entity_name").alias("set_name"), "path").distinct())
