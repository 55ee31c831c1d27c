"""Archive cost estimates: prices, curves, recommendations and break-even days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators import access as A
from stowage.operators import costs as C
from stowage.plans.storage import SNAPSHOT_TIME
from stowage.sources import writers as W
from stowage.sources.snapshots import Snapshot


def _inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Snapshot(spark, tables_dir)
    return C.cost_inputs(t.workspaces, t.bucket_usage, t.bucket_locations, t.objects)


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.priced_workspaces(_inputs(spark, tables_dir))


def workspace_cost_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket size, file counts, location and current cost per workspace."""
    return C.workspace_information(_inputs(spark, tables_dir))


def storage_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and daily storage cost in every option."""
    return C.storage_costs(_priced(spark, tables_dir))


def network_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of moving each bucket between the priced locations."""
    return C.network_costs(_priced(spark, tables_dir))


def operation_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write-operation cost of moving each bucket's files into every class."""
    return C.operation_costs(_priced(spark, tables_dir))


def retrieval_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of reading each bucket back out of every class."""
    return C.retrieval_costs(_priced(spark, tables_dir))


def transfer_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-time archive and retrieval fees per option."""
    return C.transfer_fees(_priced(spark, tables_dir))


def monthly_cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative storage cost per option, months 1 to 19."""
    return C.cost_curve(_priced(spark, tables_dir), scale="month")


def daily_cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative storage cost per option, days 1 to 550."""
    return C.cost_curve(_priced(spark, tables_dir), scale="day")


def minimum_duration_cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative cost charging each class's minimum duration."""
    return C.cost_curve(_priced(spark, tables_dir), scale="day", minimum_duration=True)


def total_cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage with minimum duration plus one-time fees, per option and day."""
    return C.cost_curve(_priced(spark, tables_dir), scale="day", minimum_duration=True,
                        fees=True)


def _homes(t: Snapshot) -> DataFrame:
    return C.bucket_homes(t.workspaces, t.bucket_usage, t.bucket_locations)


def _class_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Snapshot(spark, tables_dir)
    return A.storage_class_plan(t.objects, t.object_reads, _homes(t), SNAPSHOT_TIME)


def object_storage_class_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class in which each file costs least next year, given how it was read last year."""
    return _class_plan(spark, tables_dir).drop("bucket_name")


def write_storage_class_moves(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write ``new class,path`` lines per bucket for the files that another class suits better; moves nothing."""
    moves = _class_plan(spark, tables_dir).where("new_class <> storage_class")
    W.write_manifest(moves, out_dir, ["new_class", "path"], partition_by=["bucket_name"])


def retrieval_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What next year's reads and storage cost each workspace in every class."""
    t = Snapshot(spark, tables_dir)
    return A.retrieval_forecast(t.object_reads, _homes(t), SNAPSHOT_TIME)


def storage_class_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest option for 7 to 540 days, with the saving against staying."""
    return C.recommend_storage(_priced(spark, tables_dir))


def break_even_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each option costs no more than staying in us standard."""
    return C.break_even_days(_priced(spark, tables_dir))


def archive_cost_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workspace: the cheapest option for a year, its saving and break-even day."""
    return C.archive_savings(_priced(spark, tables_dir), days=365)


def cost_tables(inputs: DataFrame) -> dict[str, DataFrame]:
    """The twelve cost tables, keyed by name, over one set of per-workspace inputs."""
    priced = C.priced_workspaces(inputs)
    return {
        "information": C.workspace_information(inputs),
        "recommendations": C.recommend_storage(priced),
        "break_even": C.break_even_days(priced),
        "storage": C.storage_costs(priced),
        "network": C.network_costs(priced),
        "operations": C.operation_costs(priced),
        "retrieval": C.retrieval_costs(priced),
        "fees": C.transfer_fees(priced),
        "monthly_curve": C.cost_curve(priced, scale="month"),
        "daily_curve": C.cost_curve(priced, scale="day"),
        "minimum_duration_curve": C.cost_curve(priced, scale="day", minimum_duration=True),
        "total_curve": C.cost_curve(priced, scale="day", minimum_duration=True, fees=True),
    }


def cost_report(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The twelve cost tables, keyed by name (lazy)."""
    return cost_tables(_inputs(spark, tables_dir))


def write_cost_report(spark: SparkSession, tables_dir: str, out_dir: str,
                      full: bool = False) -> list[str]:
    """Write the information, recommendation and break-even tables, or all twelve.

    The per-workspace inputs (the only step that reads the listing) are
    persisted once and shared by every table written.
    """
    inputs = _inputs(spark, tables_dir).persist()
    try:
        tables = cost_tables(inputs)
        names = list(tables) if full else ["information", "recommendations", "break_even"]
        for name in names:
            W.write_table(tables[name], f"{out_dir}/{name}")
    finally:
        inputs.unpersist()
    return names


# Reference SQL (DuckDB dialect) over the snapshot tables as views of the same
# names; the tests compare each job with it.  Exact comparisons use HUGEINT
# costs in units of 1/(30 * 2^30 * 10^8) USD.

_OPTIONS_SQL = """
opts(option_order, location, storage_type, price, price_units, min_days, retrieval,
     retrieval_units, class_a, class_a_units) AS (VALUES
  (0, 'us', 'standard', 0.026, 260, 0, 0.0, 0, 0.05, 500),
  (1, 'us', 'nearline', 0.010, 100, 30, 0.01, 100, 0.10, 1000),
  (2, 'us', 'coldline', 0.007, 70, 90, 0.02, 200, 0.10, 1000),
  (3, 'us', 'archive', 0.004, 40, 365, 0.05, 500, 0.50, 5000),
  (4, 'us-central1', 'standard', 0.020, 200, 0, 0.0, 0, 0.05, 500),
  (5, 'us-central1', 'nearline', 0.010, 100, 30, 0.01, 100, 0.10, 1000),
  (6, 'us-central1', 'coldline', 0.004, 40, 90, 0.02, 200, 0.10, 1000),
  (7, 'us-central1', 'archive', 0.0012, 12, 365, 0.05, 500, 0.50, 5000)),
u AS (SELECT DISTINCT ON (namespace, workspace_name) namespace, workspace_name, usage_bytes
      FROM bucket_usage),
cnt AS (SELECT bucket_name, count(DISTINCT path) AS n FROM objects GROUP BY bucket_name),
p AS (
  SELECT w.namespace, w.workspace_name, u.usage_bytes AS b, coalesce(cnt.n, 0) AS n,
         u.usage_bytes / 1073741824.0 AS gib,
         CASE l.location WHEN 'US' THEN 'us' WHEN 'US-CENTRAL1' THEN 'us-central1' END AS home
  FROM workspaces w JOIN u USING (namespace, workspace_name)
  JOIN bucket_locations l USING (bucket_name) LEFT JOIN cnt USING (bucket_name)
  WHERE l.location IN ('US', 'US-CENTRAL1')),
po AS (
  SELECT p.*, o.option_order, o.location, o.storage_type,
         CAST(o.price AS DOUBLE) AS price, o.min_days,
         CASE WHEN o.location = p.home THEN 0.0 ELSE 0.01 END * p.gib AS archive_network,
         CAST(o.class_a AS DOUBLE) * p.n / 10000.0 AS archive_operations,
         CASE WHEN o.location = p.home THEN 0.0 ELSE 0.01 END * p.gib AS retrieval_network,
         0.05 * p.n / 10000.0 AS retrieval_operations,
         CAST(o.retrieval AS DOUBLE) * p.gib AS retrieval_fee,
         CAST(o.price_units AS HUGEINT) * p.b * 10000 AS slope_units,
         (CASE WHEN o.location = p.home THEN 0 ELSE 200 END + o.retrieval_units)
             * CAST(p.b AS HUGEINT) * 300000
           + CAST(o.class_a_units + 500 AS HUGEINT) * p.n * 30 * 1073741824 AS fees_units
  FROM p CROSS JOIN opts o),
pf AS (
  SELECT *, archive_network + archive_operations AS archive_total,
         retrieval_network + retrieval_operations + retrieval_fee AS retrieval_total,
         archive_network + archive_operations + retrieval_network + retrieval_operations
             + retrieval_fee AS fees_total
  FROM po)
"""

WORKSPACE_COST_INFORMATION_SQL = """
WITH u AS (SELECT DISTINCT ON (namespace, workspace_name) namespace, workspace_name, usage_bytes
           FROM bucket_usage),
o AS (SELECT DISTINCT ON (path) bucket_name, path FROM objects),
c AS (SELECT bucket_name, count(*) AS n,
             count(*) FILTER (WHERE NOT (ends_with(path, 'log') OR
               string_split(path, '/')[-1] IN ('stderr', 'stdout', 'script', 'memory_retry_rc',
               'rc', 'output', 'gcs_delocalization.sh', 'gcs_localization.sh',
               'gcs_transfer.sh'))) AS n_wo
      FROM o GROUP BY bucket_name)
SELECT w.namespace, w.workspace_name, w.bucket_name AS bucket,
       u.usage_bytes / 1e9 AS gb, u.usage_bytes / 1073741824.0 AS gib,
       u.usage_bytes / 1e9 * 0.026 AS reported_monthly_cost,
       u.usage_bytes / 1073741824.0 * 0.026 AS actual_monthly_cost,
       coalesce(c.n, 0) AS n_files, coalesce(c.n_wo, 0) AS n_files_without_logs,
       l.location,
       CASE l.location WHEN 'US' THEN 'us' WHEN 'US-CENTRAL1' THEN 'us-central1' END AS home
FROM workspaces w LEFT JOIN u USING (namespace, workspace_name)
LEFT JOIN bucket_locations l USING (bucket_name) LEFT JOIN c USING (bucket_name)
"""

STORAGE_COSTS_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, location, storage_type, price * gib AS monthly_cost,
       price * gib / 30.0 AS daily_cost FROM pf
"""

NETWORK_COSTS_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, s.loc AS source, d.loc AS destination,
       CASE WHEN s.loc = d.loc THEN 0.0 ELSE 0.01 END * gib AS cost
FROM p, (VALUES ('us'), ('us-central1')) s(loc), (VALUES ('us'), ('us-central1')) d(loc)
"""

OPERATION_COSTS_SQL = """
WITH u AS (SELECT DISTINCT ON (namespace, workspace_name) namespace, workspace_name, usage_bytes
           FROM bucket_usage),
o AS (SELECT DISTINCT ON (path) bucket_name, path FROM objects),
c AS (SELECT bucket_name, count(*) AS n,
             count(*) FILTER (WHERE NOT (ends_with(path, 'log') OR
               string_split(path, '/')[-1] IN ('stderr', 'stdout', 'script', 'memory_retry_rc',
               'rc', 'output', 'gcs_delocalization.sh', 'gcs_localization.sh',
               'gcs_transfer.sh'))) AS n_wo
      FROM o GROUP BY bucket_name)
SELECT w.namespace, w.workspace_name, t.storage_type,
       t.rate * coalesce(c.n, 0) / 10000.0 AS cost,
       t.rate * coalesce(c.n_wo, 0) / 10000.0 AS cost_without_logs
FROM workspaces w JOIN u USING (namespace, workspace_name)
JOIN bucket_locations l USING (bucket_name) LEFT JOIN c USING (bucket_name),
(VALUES ('standard', 0.05), ('nearline', 0.10), ('coldline', 0.10), ('archive', 0.50))
    t(storage_type, rate)
WHERE l.location IN ('US', 'US-CENTRAL1')
"""

RETRIEVAL_COSTS_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, t.storage_type, t.rate * gib AS cost
FROM p, (VALUES ('standard', 0.0), ('nearline', 0.01), ('coldline', 0.02), ('archive', 0.05))
    t(storage_type, rate)
"""

TRANSFER_FEES_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, location, storage_type, archive_network, archive_operations,
       retrieval_network, retrieval_operations, retrieval_fee, archive_total, retrieval_total,
       fees_total
FROM pf
"""

MONTHLY_COST_CURVE_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, location, storage_type, CAST(m AS INT) AS month,
       m * price * gib AS cost
FROM pf, range(1, 20) r(m)
"""

DAILY_COST_CURVE_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, location, storage_type, CAST(d AS INT) AS day,
       d * price * gib / 30.0 AS cost
FROM pf, range(1, 551) r(d)
"""

MINIMUM_DURATION_COST_CURVE_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, location, storage_type, CAST(d AS INT) AS day,
       price * gib / 30.0 * greatest(d, min_days + 1) AS cost
FROM pf, range(1, 551) r(d)
"""

TOTAL_COST_CURVE_SQL = f"""
WITH {_OPTIONS_SQL}
SELECT namespace, workspace_name, location, storage_type, CAST(d AS INT) AS day,
       price * gib / 30.0 * greatest(d, min_days + 1) + fees_total AS cost
FROM pf, range(1, 551) r(d)
"""

STORAGE_CLASS_RECOMMENDATIONS_SQL = f"""
WITH {_OPTIONS_SQL},
c AS (
  SELECT namespace, workspace_name, option_order, location, storage_type, gib, d AS days,
         slope_units * greatest(d, min_days + 1) + fees_units AS exact,
         price * gib / 30.0 * greatest(d, min_days + 1) + fees_total AS total_cost
  FROM pf, (VALUES (7), (15), (30), (45), (60), (90), (120), (150), (180), (270), (360), (540))
      t(d))
SELECT namespace, workspace_name, CAST(days AS INT) AS days, location, storage_type, total_cost,
       0.026 * gib / 30.0 * days AS stay_cost, total_cost - 0.026 * gib / 30.0 * days AS difference
FROM c
QUALIFY row_number() OVER (PARTITION BY namespace, workspace_name, days
                           ORDER BY exact, option_order) = 1
"""

ARCHIVE_COST_SAVINGS_SQL = f"""
WITH {_OPTIONS_SQL},
c AS (
  SELECT namespace, workspace_name, option_order, location, storage_type, gib,
         slope_units * greatest(365, min_days + 1) + fees_units AS exact,
         price * gib / 30.0 * greatest(365, min_days + 1) + fees_total AS total_cost
  FROM pf),
best AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY namespace, workspace_name
                                             ORDER BY exact, option_order) = 1),
d AS (
  SELECT namespace, workspace_name, option_order, dd AS day,
         slope_units * greatest(dd, min_days + 1) + fees_units AS exact
  FROM pf, range(1, 551) r(dd)),
be AS (
  SELECT d.namespace, d.workspace_name, d.option_order,
         CAST(min(d.day) FILTER (WHERE d.exact <= b.exact) AS INT) AS break_even_day
  FROM d JOIN d b ON b.namespace = d.namespace AND b.workspace_name = d.workspace_name
                 AND b.day = d.day AND b.option_order = 0
  WHERE d.option_order <> 0 GROUP BY ALL)
SELECT best.namespace, best.workspace_name, best.location, best.storage_type, best.total_cost,
       0.026 * best.gib / 30.0 * 365 AS stay_cost,
       0.026 * best.gib / 30.0 * 365 - best.total_cost AS saving, be.break_even_day
FROM best LEFT JOIN be USING (namespace, workspace_name, option_order)
"""

BREAK_EVEN_DAYS_SQL = f"""
WITH {_OPTIONS_SQL},
c AS (
  SELECT namespace, workspace_name, option_order, location, storage_type, d AS day,
         slope_units * greatest(d, min_days + 1) + fees_units AS exact
  FROM pf, range(1, 551) r(d)),
base AS (SELECT namespace, workspace_name, day, exact AS base FROM c WHERE option_order = 0)
SELECT c.namespace, c.workspace_name, c.location, c.storage_type,
       CAST(min(c.day) FILTER (WHERE c.exact <= base.base) AS INT) AS break_even_day
FROM c JOIN base USING (namespace, workspace_name, day)
WHERE c.option_order <> 0
GROUP BY c.namespace, c.workspace_name, c.location, c.storage_type
"""
