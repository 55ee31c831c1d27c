"""Properties checked against brute force, exact counts and the contracts' laws."""

from __future__ import annotations

import json
import math
from collections import defaultdict, deque

import duckdb
import pytest
from pyspark.sql import functions as F
from stowage.operators import costs as K
from stowage.operators import entity_graph as G
from stowage.operators import inventory as I
from stowage.plans import inventory, references
from stowage.sources.snapshots import Snapshot
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_break_even_closed_form_equals_day_scan(spark, folder):
    t = Snapshot(spark, data_dir(folder))
    priced = K.priced_workspaces(K.cost_inputs(t.workspaces, t.bucket_usage,
                                               t.bucket_locations, t.objects))
    closed = K.break_even_days(priced)
    scanned = K.scan_break_even_days(K.exact_cost_curve(priced))
    diff = closed.exceptAll(scanned).count() + scanned.exceptAll(closed).count()
    assert diff == 0


def test_break_even_closed_form_on_extreme_sizes(spark):
    rows = []
    for i, b in enumerate([0, 1, 1000, 2 ** 30, 3 * 2 ** 40 + 7, 2 ** 50, 2 ** 62]):
        for n in [0, 1, 10 ** 4, 10 ** 7]:
            for home in ["us", "us-central1"]:
                rows.append(("n", f"w{i}-{n}-{home}", b, n, n, home))
    priced = spark.createDataFrame(rows, "namespace string, workspace_name string, "
                                         "usage_bytes bigint, n_files bigint, "
                                         "n_files_without_logs bigint, home string")
    closed = K.break_even_days(priced)
    scanned = K.scan_break_even_days(K.exact_cost_curve(priced))
    assert closed.exceptAll(scanned).count() == 0 and scanned.exceptAll(closed).count() == 0


def _python_closure(rows):
    """Breadth-first search over links parsed with the json module."""
    seen_rows = {}
    for ns, wn, et, en, attrs in rows:
        seen_rows.setdefault((ns, wn, et, en), attrs)
    edges = defaultdict(set)
    for (ns, wn, et, en), attrs in seen_rows.items():
        for v in json.loads(attrs).values():
            items = [v]
            if isinstance(v, dict) and v.get("itemsType") == "EntityReference":
                items += list(v.get("items", []))
            for x in items:
                if isinstance(x, dict) and "entityType" in x and "entityName" in x \
                        and isinstance(x["entityType"], str) and isinstance(x["entityName"], str):
                    edges[(ns, wn, et, en)].add((x["entityType"], x["entityName"]))
    out = set()
    for (ns, wn, et, en) in seen_rows:
        depth = {}
        queue = deque([((et, en), 0)])
        while queue:
            (t, n), d = queue.popleft()
            for nxt in edges.get((ns, wn, t, n), ()):
                if nxt not in depth:
                    depth[nxt] = d + 1
                    queue.append((nxt, d + 1))
        out |= {(ns, wn, et, en, t, n, d) for (t, n), d in depth.items()}
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_closure_matches_breadth_first_search(spark, folder):
    entities = Snapshot(spark, data_dir(folder)).entities
    rows = [tuple(r) for r in entities.select("namespace", "workspace_name", "entity_type",
                                              "entity_name", "attributes").collect()]
    expected = _python_closure(rows)
    got = {tuple(r) for r in G.link_closure(G.entity_links(entities)).collect()}
    assert got == expected


def test_link_closure_on_a_cycle(spark):
    links = spark.createDataFrame(
        [("n", "w", "t", "a", "t", "b"), ("n", "w", "t", "b", "t", "c"),
         ("n", "w", "t", "c", "t", "a"), ("n", "w", "t", "c", "t", "gone")],
        "namespace string, workspace_name string, entity_type string, entity_name string, "
        "target_type string, target_name string")
    got = {(r.entity_name, r.target_name, r.depth) for r in G.link_closure(links).collect()}
    assert ("a", "a", 3) in got and ("a", "gone", 3) in got and ("a", "c", 2) in got
    assert len(got) == 12


def _exact(tables, sql):
    con = duckdb.connect()
    for t in ["objects", "workspaces"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    tables = data_dir(folder)
    exact = dict(_exact(tables, "SELECT w.namespace, count(DISTINCT o.path) FROM objects o "
                                "JOIN workspaces w USING (bucket_name) GROUP BY 1"))
    got = {r.namespace: r.approx_objects
           for r in inventory.approx_distinct_objects_by_namespace(spark, tables).collect()}
    assert set(got) == set(exact)
    for ns, n in exact.items():
        assert abs(got[ns] - n) <= 0.05 * n, (ns, got[ns], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_size_quantiles_are_actual_sizes_of_the_right_rank(spark, folder):
    tables = data_dir(folder)
    sizes = defaultdict(list)
    for ns, wn, s in _exact(tables, "SELECT w.namespace, w.workspace_name, o.size_bytes FROM "
                                    "(SELECT DISTINCT ON (path) * FROM objects) o JOIN "
                                    "workspaces w USING (bucket_name) "
                                    "WHERE o.size_bytes IS NOT NULL"):
        sizes[(ns, wn)].append(s)
    rows = inventory.approx_size_quantiles(spark, tables).collect()
    assert {(r.namespace, r.workspace_name) for r in rows} == set(sizes)
    for r in rows:
        xs = sorted(sizes[(r.namespace, r.workspace_name)])
        n = len(xs)
        assert r.n_sized == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_file_types_threshold(spark, folder):
    tables = data_dir(folder)
    got = {r.file_type: r.approx_count
           for r in inventory.frequent_file_types(spark, tables).collect()}
    exact = dict(_exact(tables, "SELECT string_split(string_split(path, '/')[-1], '.')[-1], "
                                "count(*) FROM (SELECT DISTINCT path FROM objects) GROUP BY 1"))
    n = sum(exact.values())
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
    for t, c in got.items():
        assert exact[t] >= 0.009 * n and abs(c - exact[t]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_member_files_law(spark, folder):
    tables = data_dir(folder)
    got = references.set_member_files(spark, tables)
    assert got.where(~F.col("set_type").endswith("_set")).count() == 0
    assert got.count() == got.distinct().count()


def test_size_imputation_beats_global_median_on_held_out_sizes(spark):
    from stowage.operators import forecasting as FC
    t = Snapshot(spark, data_dir("sf0.1"))
    features = FC.size_features(I.workspace_objects(t.objects, t.workspaces)) \
        .where(F.col("size_bytes").isNotNull())
    held = F.abs(F.xxhash64("path")) % 10 == 0
    train = features.withColumn("size_bytes", F.when(held, F.lit(None)).otherwise(F.col("size_bytes")))
    models = FC.fit_size_medians(train)
    targets = features.where(held).withColumnRenamed("size_bytes", "actual")
    pred = FC.predict_sizes(targets, models)
    err = F.abs(F.log1p("typical_size_bytes") - F.log1p("actual"))
    model_err = pred.select(F.avg(err)).first()[0]
    global_median = train.select(F.percentile_approx("size_bytes", 0.5)).first()[0]
    base_err = targets.select(F.avg(F.abs(F.log1p(F.lit(global_median)) - F.log1p("actual")))) \
        .first()[0]
    assert pred.where("predicted_size_bytes IS NULL OR typical_size_bytes IS NULL").count() == 0
    assert model_err < base_err


def test_expected_sizes_add_up_to_the_true_total(spark):
    from stowage.operators import forecasting as FC
    t = Snapshot(spark, data_dir("sf0.1"))
    features = FC.size_features(I.workspace_objects(t.objects, t.workspaces)).where("size_bytes IS NOT NULL").persist()
    actual = features.agg(F.sum("size_bytes")).first()[0]
    total, fold = 0, F.pmod(F.xxhash64("path"), F.lit(5))
    for k in range(5):
        models = FC.fit_size_medians(features.where(fold != k))
        held = features.where(fold == k).drop("size_bytes")
        total += FC.predict_sizes(held, models).agg(F.sum("predicted_size_bytes")).first()[0]
    features.unpersist()
    assert total == pytest.approx(actual, rel=0.1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_member_files_against_breadth_first_search(spark, folder):
    from stowage.operators import references as R
    entities = Snapshot(spark, data_dir(folder)).entities
    rows = [tuple(r) for r in entities.select("namespace", "workspace_name", "entity_type",
                                              "entity_name", "attributes").collect()]
    closure = _python_closure(rows)
    refs = defaultdict(set)
    for r in R.entity_attribute_references(entities).collect():
        refs[(r.namespace, r.workspace_name, r.entity_type, r.entity_name)].add(r.path)
    expected = set()
    sets = {(ns, wn, et, en) for ns, wn, et, en, _ in rows if et.endswith("_set")}
    for ns, wn, et, en in sets:
        reached = {(t, n) for (a, b, c, d, t, n, _) in closure if (a, b, c, d) == (ns, wn, et, en)}
        for t, n in reached | {(et, en)}:
            expected |= {(ns, wn, et, en, p) for p in refs.get((ns, wn, t, n), ())}
    got = {tuple(r) for r in references.set_member_files(spark, data_dir(folder)).collect()}
    assert got == expected


def growth_history(spark, folder):
    """Known bytes added per workspace and month, counted back from January 2025 as month 0."""
    t = Snapshot(spark, data_dir(folder))
    objects = I.workspace_objects(t.objects, t.workspaces, ("size_bytes", "time_created"))
    added = defaultdict(lambda: defaultdict(int))
    for r in objects.where(F.col("size_bytes").isNotNull()).collect():
        month = min((r.time_created.year * 12 + r.time_created.month) - (2025 * 12 + 1), 0)
        added[r.namespace, r.workspace_name][month] += r.size_bytes
    return objects, t.bucket_usage, added


def test_growth_forecast_is_the_median_month(spark):
    from statistics import median

    from stowage.operators import forecasting as FC
    objects, usage, added = growth_history(spark, "odd")
    extra = spark.createDataFrame([("lab", "no objects", 10, None)], usage.schema)
    got = {(r.namespace, r.workspace_name): r
           for r in FC.growth_forecast(objects, usage.union(extra), "2025-01-15T00:00:00Z", 6, 24).collect()}
    assert set(got) >= set(added) | {("lab", "no objects")}
    assert got["lab", "no objects"].forecast_bytes == 10
    for key, months in added.items():
        typical = median(months.get(m, 0) for m in range(-24, 0))
        assert got[key].monthly_growth_bytes == pytest.approx(typical)
        assert got[key].forecast_bytes == pytest.approx(got[key].current_bytes + 6 * typical, abs=1)


@pytest.mark.parametrize("snapshot", ["2024-07-01T00:00:00Z", "2024-01-01T00:00:00Z", "2023-07-01T00:00:00Z"])
def test_growth_forecast_beats_no_growth(spark, snapshot):
    from stowage.operators import forecasting as FC
    objects, usage, added = growth_history(spark, "sf0.1")
    known = objects.where(F.col("time_created") < F.lit(snapshot).cast("timestamp"))
    month = (int(snapshot[:4]) * 12 + int(snapshot[5:7])) - (2025 * 12 + 1)
    error = idle = 0
    for r in FC.growth_forecast(known, usage.limit(0), snapshot, 6, 24).collect():
        months = added[r.namespace, r.workspace_name]
        later = sum(size for m, size in months.items() if m < month + 6)
        error += abs(r.forecast_bytes - later)
        idle += abs(r.current_bytes - later)
    assert error < idle
