"""Jobs about references: which stored files do workspaces mention?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators import entity_graph as G
from stowage.operators import exports as X
from stowage.operators import references as R
from stowage.sources import entity_json
from stowage.sources import entity_tables as ET
from stowage.sources import writers as W
from stowage.sources.snapshots import Snapshot


def workspace_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every storage URI a workspace's attributes or metadata rows mention."""
    t = Snapshot(spark, tables_dir)
    return R.all_references(t.workspaces, t.entities)


def workspace_attribute_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage URIs that workspace-level attributes name directly."""
    return R.workspace_attribute_references(Snapshot(spark, tables_dir).workspaces)


def entity_attribute_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage URIs that metadata rows name, in every value shape."""
    return R.entity_attribute_references(Snapshot(spark, tables_dir).entities)


def protected_all_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URIs from every attribute, lists and link-named keys included."""
    t = Snapshot(spark, tables_dir)
    return R.all_references(t.workspaces, t.entities, protect_all=True)


def flatten_attribute_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves of every list-valued attribute, in order, at any depth."""
    t = Snapshot(spark, tables_dir)
    return R.flatten_attribute_lists(t.workspaces, t.entities)


def link_attribute_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata attributes skipped as links because the key names a table."""
    return R.link_attribute_cells(Snapshot(spark, tables_dir).entities)


def entity_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata tables per workspace with their row counts."""
    return R.entity_types(Snapshot(spark, tables_dir).entities)


def unreferenced_anywhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed paths no workspace mentions: the cross-workspace cleanup scope."""
    t = Snapshot(spark, tables_dir)
    return R.unreferenced_anywhere(t.objects, R.all_references(t.workspaces, t.entities))


def referenced_and_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths both stored and mentioned by some workspace."""
    t = Snapshot(spark, tables_dir)
    return R.referenced_and_listed(t.objects, R.all_references(t.workspaces, t.entities))


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References into a workspace bucket whose file is not listed."""
    t = Snapshot(spark, tables_dir)
    return R.broken_references(R.all_references(t.workspaces, t.entities), t.workspaces,
                               t.objects)


def cross_workspace_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References into another workspace's bucket."""
    t = Snapshot(spark, tables_dir)
    return R.cross_workspace_references(R.all_references(t.workspaces, t.entities),
                                        t.workspaces, t.objects)


def file_size_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored size of every referenced path."""
    t = Snapshot(spark, tables_dir)
    return R.file_size_lookup(R.all_references(t.workspaces, t.entities), t.objects)


def entity_link_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity each entity reaches through links, with the fewest links."""
    return G.link_closure(G.entity_links(Snapshot(spark, tables_dir).entities))


def set_member_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each set's members reference, directly or through further links."""
    entities = Snapshot(spark, tables_dir).entities
    return G.set_member_files(entities, R.entity_attribute_references(entities))


def check_export_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested table export, found or not, with the workspace's tables."""
    t = Snapshot(spark, tables_dir)
    return X.check_export_requests(t.export_requests, t.entities)


def export_entity_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested metadata tables in long form, one row per entity and key."""
    t = Snapshot(spark, tables_dir)
    return X.export_entity_tables(t.export_requests, t.entities)


def write_entity_exports(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write each found export request as a wide TSV, and the request check."""
    t = Snapshot(spark, tables_dir)
    W.write_table(X.check_export_requests(t.export_requests, t.entities), f"{out_dir}/requests")
    ET.write_entity_tables(X.export_entity_tables(t.export_requests, t.entities),
                           f"{out_dir}/tables")


def write_references(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the references table as tab-separated text with header."""
    W.write_table(workspace_references(spark, tables_dir), out_dir)


def column_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download plan for the ``bam`` files of ``sample`` rows."""
    return X.column_fetch_plan(Snapshot(spark, tables_dir).entities, "sample", "bam")


def write_snapshot_references(spark: SparkSession, workspace_records: str, entity_snapshots: str, out_dir: str,
                              protect_all: bool = False) -> None:
    """From the platform's raw JSON answers to the references table, as text with header."""
    workspaces = entity_json.read_workspace_records(spark, workspace_records)
    entities = entity_json.entity_table(entity_json.read_entity_snapshots(spark, entity_snapshots))
    W.write_table(R.all_references(workspaces, entities, protect_all), out_dir)


# Reference SQL (DuckDB dialect) over the snapshot tables as views of the same
# names; the tests compare each job with it.

_LOG_BASENAMES_SQL = ("('stderr', 'stdout', 'script', 'memory_retry_rc', 'rc', 'output', "
                      "'gcs_delocalization.sh', 'gcs_localization.sh', 'gcs_transfer.sh')")

WORKSPACE_ATTRIBUTE_REFERENCES_SQL = """
SELECT w.namespace, w.workspace_name, 'workspace data' AS entity_type,
       CAST(NULL AS VARCHAR) AS entity_name, e.key AS attribute, e.value ->> '$' AS path
FROM workspaces w, json_each(w.attributes) e
WHERE e.type = 'VARCHAR' AND e.key NOT IN ('description', 'tag:tags')
  AND starts_with(e.value ->> '$', 'gs://')
"""

_ENTITY_CELLS_SQL = """
ents AS (SELECT DISTINCT ON (namespace, workspace_name, entity_type, entity_name) * FROM entities),
types AS (SELECT DISTINCT namespace, workspace_name, entity_type FROM entities),
cells AS (
  SELECT n.namespace, n.workspace_name, n.entity_type, n.entity_name, e.key AS attribute,
         e.value AS v, e.type AS t,
         EXISTS (SELECT 1 FROM types y WHERE y.namespace = n.namespace
                 AND y.workspace_name = n.workspace_name AND y.entity_type = e.key) AS link_key
  FROM ents n, json_each(n.attributes) e)
"""

_VALUE_STRINGS_SQL = """
  SELECT namespace, workspace_name, entity_type, entity_name, attribute, v ->> '$' AS s,
         0 AS part, 0 AS pos
  FROM {cells} WHERE t = 'VARCHAR'
  UNION ALL
  SELECT c.namespace, c.workspace_name, c.entity_type, c.entity_name, c.attribute,
         x.value ->> '$', 1, x.id
  FROM {cells} c, json_tree(c.v) x
  WHERE c.t = 'ARRAY' AND x.type = 'VARCHAR' AND regexp_full_match(x.fullkey, '\\$(\\[[0-9]+\\])+')
  UNION ALL
  SELECT c.namespace, c.workspace_name, c.entity_type, c.entity_name, c.attribute,
         x.value ->> '$', 2, x.id
  FROM {cells} c, json_each(c.v, '$.items') x
  WHERE c.t = 'OBJECT' AND c.v ->> '$.itemsType' = 'AttributeValue' AND x.type = 'VARCHAR'
"""

ENTITY_ATTRIBUTE_REFERENCES_SQL = f"""
WITH {_ENTITY_CELLS_SQL},
kept AS (SELECT * FROM cells WHERE NOT link_key),
s AS ({_VALUE_STRINGS_SQL.format(cells="kept")})
SELECT namespace, workspace_name, entity_type, entity_name, attribute, s AS path
FROM s WHERE starts_with(s, 'gs://')
"""

WORKSPACE_REFERENCES_SQL = f"""
SELECT * FROM ({WORKSPACE_ATTRIBUTE_REFERENCES_SQL})
UNION ALL
SELECT * FROM ({ENTITY_ATTRIBUTE_REFERENCES_SQL})
"""

PROTECTED_ALL_REFERENCES_SQL = f"""
WITH {_ENTITY_CELLS_SQL},
wcells AS (
  SELECT w.namespace, w.workspace_name, 'workspace data' AS entity_type,
         CAST(NULL AS VARCHAR) AS entity_name, e.key AS attribute, e.value AS v, e.type AS t
  FROM workspaces w, json_each(w.attributes) e
  WHERE e.key NOT IN ('description', 'tag:tags')),
allcells AS (
  SELECT namespace, workspace_name, entity_type, entity_name, attribute, v, t FROM wcells
  UNION ALL
  SELECT namespace, workspace_name, entity_type, entity_name, attribute, v, t FROM cells),
s AS ({_VALUE_STRINGS_SQL.format(cells="allcells")})
SELECT namespace, workspace_name, entity_type, entity_name, attribute, s AS path
FROM s WHERE starts_with(s, 'gs://')
"""

LINK_ATTRIBUTE_CELLS_SQL = f"""
WITH {_ENTITY_CELLS_SQL}
SELECT DISTINCT namespace, workspace_name, entity_type, entity_name, attribute
FROM cells WHERE link_key
"""

FLATTEN_ATTRIBUTE_LISTS_SQL = f"""
WITH {_ENTITY_CELLS_SQL},
wcells AS (
  SELECT w.namespace, w.workspace_name, 'workspace data' AS entity_type,
         CAST(NULL AS VARCHAR) AS entity_name, e.key AS attribute, e.value AS v, e.type AS t
  FROM workspaces w, json_each(w.attributes) e),
allcells AS (
  SELECT namespace, workspace_name, entity_type, entity_name, attribute, v, t FROM wcells
  UNION ALL
  SELECT namespace, workspace_name, entity_type, entity_name, attribute, v, t FROM cells),
leaves AS (
  SELECT c.namespace, c.workspace_name, c.entity_type, c.entity_name, c.attribute, x.id,
         x.type, x.value
  FROM allcells c, json_tree(c.v) x
  WHERE c.t = 'ARRAY' AND x.type <> 'ARRAY' AND regexp_full_match(x.fullkey, '\\$(\\[[0-9]+\\])+'))
SELECT namespace, workspace_name, entity_type, entity_name, attribute,
       CAST(row_number() OVER (PARTITION BY namespace, workspace_name, entity_type, entity_name,
                                            attribute ORDER BY id) - 1 AS INT) AS position,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                 WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' ELSE 'number' END
           AS leaf_kind,
       CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS leaf_text
FROM leaves
"""

ENTITY_TYPES_SQL = """
SELECT namespace, workspace_name, entity_type, count(DISTINCT entity_name) AS n_entities
FROM entities GROUP BY ALL
"""

UNREFERENCED_ANYWHERE_SQL = f"""
SELECT DISTINCT path FROM objects
WHERE path NOT IN (SELECT path FROM ({WORKSPACE_REFERENCES_SQL}))
"""

REFERENCED_AND_LISTED_SQL = f"""
SELECT DISTINCT path FROM objects
WHERE path IN (SELECT path FROM ({WORKSPACE_REFERENCES_SQL}))
"""

BROKEN_REFERENCES_SQL = f"""
SELECT r.*, w.bucket_name AS target_bucket
FROM ({WORKSPACE_REFERENCES_SQL}) r JOIN workspaces w
  ON starts_with(r.path, 'gs://' || w.bucket_name || '/')
WHERE r.path NOT IN (SELECT path FROM objects)
"""

CROSS_WORKSPACE_REFERENCES_SQL = f"""
SELECT r.*, w.namespace AS target_namespace, w.workspace_name AS target_workspace_name,
       r.path IN (SELECT path FROM objects) AS target_listed
FROM ({WORKSPACE_REFERENCES_SQL}) r JOIN workspaces w
  ON starts_with(r.path, 'gs://' || w.bucket_name || '/')
WHERE NOT (w.namespace = r.namespace AND w.workspace_name = r.workspace_name)
"""

FILE_SIZE_LOOKUP_SQL = f"""
WITH o AS (SELECT DISTINCT ON (path) path, size_bytes FROM objects)
SELECT r.path, o.path IS NOT NULL AS listed, o.size_bytes
FROM (SELECT DISTINCT path FROM ({WORKSPACE_REFERENCES_SQL})) r LEFT JOIN o USING (path)
"""

CHECK_EXPORT_REQUESTS_SQL = """
WITH t AS (SELECT namespace, workspace_name, list_sort(list(DISTINCT entity_type)) AS types
           FROM entities GROUP BY ALL)
SELECT r.namespace, r.workspace_name, r.entity_type,
       coalesce(list_contains(t.types, r.entity_type), false) AS found,
       coalesce(t.types, []) AS available_types
FROM (SELECT DISTINCT * FROM export_requests) r LEFT JOIN t USING (namespace, workspace_name)
"""

COLUMN_FETCH_PLAN_SQL = """
WITH e AS (
  SELECT DISTINCT ON (namespace, workspace_name, entity_name) namespace, workspace_name,
         entity_name, attributes FROM entities WHERE entity_type = 'sample'),
p AS (
  SELECT namespace, workspace_name, entity_name, attributes ->> '$.bam' AS source
  FROM e WHERE json_type(attributes, '$.bam') = 'VARCHAR'
    AND starts_with(attributes ->> '$.bam', 'gs://')),
q AS (SELECT *, 'bam/' || string_split(source, '/')[-1] AS destination FROM p)
SELECT q.*, (SELECT count(DISTINCT q2.source) FROM q q2 WHERE q2.namespace = q.namespace
             AND q2.workspace_name = q.workspace_name
             AND q2.destination = q.destination) > 1 AS collides
FROM q
"""

EXPORT_ENTITY_TABLES_SQL = """
WITH r AS (SELECT DISTINCT r.namespace, r.workspace_name, r.entity_type FROM export_requests r
           WHERE EXISTS (SELECT 1 FROM entities e WHERE e.namespace = r.namespace
                         AND e.workspace_name = r.workspace_name
                         AND e.entity_type = r.entity_type)),
e AS (SELECT DISTINCT ON (namespace, workspace_name, entity_type, entity_name) * FROM entities)
SELECT e.namespace, e.workspace_name, e.entity_type, e.entity_name, x.key AS attribute,
       CASE WHEN x.type = 'VARCHAR' THEN x.value ->> '$' WHEN x.type = 'NULL' THEN NULL
            ELSE CAST(json(x.value) AS VARCHAR) END AS value
FROM e JOIN r USING (namespace, workspace_name, entity_type)
LEFT JOIN json_each(e.attributes) x ON true
"""
