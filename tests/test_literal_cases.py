"""Hand-worked cases for cleanup, reference extraction, copy logs, reports and costs.

All inputs here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from stowage.operators import costs as K
from stowage.operators import references as R
from stowage.operators import transfers as T

WS = ("ns", "ws")


def _objects(spark, paths):
    return spark.createDataFrame([(*WS, "b", p, 1) for p in paths],
                                 "namespace string, workspace_name string, bucket_name string, "
                                 "path string, size_bytes bigint")


def _ref_rows(spark, entity_values, workspace_values):
    ents = [(*WS, "sample", f"s{i}", json.dumps(attrs)) for i, attrs in enumerate(entity_values)]
    ents.append((*WS, "participant", "p0", "{}"))
    entities = spark.createDataFrame(ents, "namespace string, workspace_name string, "
                                           "entity_type string, entity_name string, "
                                           "attributes string")
    workspaces = spark.createDataFrame([(*WS, "b", json.dumps(workspace_values))],
                                       "namespace string, workspace_name string, "
                                       "bucket_name string, attributes string")
    return workspaces, entities


def test_reference_extraction_shapes(spark):
    entity_values = [
        {"f": "gs://b/1"},
        {"f": None}, {"f": 3}, {"f": True}, {"f": "text"}, {"f": " gs://b/1"},
        {"f": ["gs://b/1", ["gs://b/2", ["gs://b/1"]], {"k": "gs://b/3"}]},
        {"f": {"itemsType": "AttributeValue", "items": ["gs://b/1", 3, ["gs://b/2"]]}},
        {"f": {"itemsType": "EntityReference", "items": []}}, {"f": {"k": "gs://b/1"}},
        {"participant": "gs://b/1"},
        {"description": "gs://b/1"},
    ]
    workspace_values = {
        "f1": "gs://b/1", "f2": None, "f3": " gs://b/1",
        "f4": ["gs://b/1", ["gs://b/2"]],
        "f5": {"itemsType": "AttributeValue", "items": ["gs://b/1"]},
        "f6": {"itemsType": "Other"},
        "participant": "gs://b/1", "description": "gs://b/1",
    }
    workspaces, entities = _ref_rows(spark, entity_values, workspace_values)
    ent = sorted((r.entity_name, r.attribute, r.path)
                 for r in R.entity_attribute_references(entities).collect())
    assert ent == sorted([
        ("s0", "f", "gs://b/1"),
        ("s6", "f", "gs://b/1"), ("s6", "f", "gs://b/2"), ("s6", "f", "gs://b/1"),
        ("s7", "f", "gs://b/1"),
        ("s11", "description", "gs://b/1"),
    ])
    ws = sorted((r.attribute, r.path, r.entity_type, r.entity_name)
                for r in R.workspace_attribute_references(workspaces).collect())
    assert ws == [("f1", "gs://b/1", "workspace data", None),
                  ("participant", "gs://b/1", "workspace data", None)]
    protected = R.all_references(workspaces, entities, protect_all=True)
    with pytest.raises(Exception, match="itemsType"):
        protected.collect()


def test_unknown_items_type_fails_the_job(spark):
    workspaces, entities = _ref_rows(spark, [{"f": {"itemsType": "Other", "items": []}}], {})
    with pytest.raises(Exception, match="unknown itemsType"):
        R.entity_attribute_references(entities).collect()


def test_protect_all_adds_lists_and_link_keys(spark):
    workspaces, entities = _ref_rows(
        spark, [{"participant": "gs://b/9", "f": "gs://b/1"}],
        {"f4": ["gs://b/1", ["gs://b/2"]], "f1": "gs://b/3"})
    plain = {(r.entity_type, r.attribute, r.path)
             for r in R.all_references(workspaces, entities).collect()}
    protected = {(r.entity_type, r.attribute, r.path)
                 for r in R.all_references(workspaces, entities, protect_all=True).collect()}
    assert plain < protected
    assert ("sample", "participant", "gs://b/9") in protected - plain
    assert ("workspace data", "f4", "gs://b/2") in protected - plain


def test_deep_lists_flatten_in_order(spark):
    deep = "gs://b/deep"
    for _ in range(20):
        deep = [deep]
    workspaces, entities = _ref_rows(spark, [{"f": ["gs://b/0", deep, ["gs://b/1", 2, None]]}], {})
    rows = R.flatten_attribute_lists(workspaces, entities).where("entity_name = 's0'") \
        .orderBy("position").collect()
    assert [(r.position, r.leaf_kind, r.leaf_text) for r in rows] == [
        (0, "string", "gs://b/0"), (1, "string", "gs://b/deep"), (2, "string", "gs://b/1"),
        (3, "number", None), (4, "null", None)]


COPY_LOG = [("L", "gs://s/a", "gs://d/s/a", 100, 100, "OK"),
            ("L", "gs://s/b,c", "gs://d/s/b,c", 0, 0, "OK"),
            ("L", "gs://s/e", "gs://d/s/e", 50, None, "error"),
            ("L", "gs://s/f", "gs://d/s/f", 25, 0, "skip")]


def _copy_log(spark):
    return spark.createDataFrame(COPY_LOG, "log_name string, source string, destination string, "
                                           "source_size bigint, bytes_transferred bigint, "
                                           "result string")


def test_copy_log_summary_and_lists(spark):
    log = _copy_log(spark)
    (s,) = T.copy_summary(log).collect()
    assert (s.n_files_attempted, s.n_files_success, s.bytes_attempted, s.bytes_success) == \
        (4, 2, 175, 100)
    assert not s.all_files_succeeded and not s.all_bytes_succeeded
    assert [r.source for r in T.copied_sources(log).orderBy("source").collect()] == \
        ["gs://s/a", "gs://s/b,c"]
    restore = T.plan_restore_from_copy_log(log).collect()
    assert len(restore) == 4 and {(r.source, r.destination) for r in restore} == \
        {(d, s) for _, s, d, *_ in COPY_LOG}


def test_copy_plan_and_restore_are_inverse(spark):
    objs = spark.createDataFrame([("s", "gs://s/a"), ("s", "gs://s/b,c"), ("s", "gs://s/e"),
                                  ("s", "gs://s/f"), ("s", "gs://s/dir/ x é/")],
                                 "bucket_name string, path string")
    plan = T.plan_copy(objs, "gs://d")
    got = {(r.source, r.destination) for r in plan.collect()}
    assert {(s, d) for _, s, d, *_ in COPY_LOG} <= got
    back = T.plan_restore(plan.select(plan["destination"].alias("uri")))
    assert {(r.destination, r.bucket, r.archive_bucket) for r in back.collect()} == \
        {(r.source, "s", "d") for r in plan.collect()}
    mirror = {r.destination for r in T.plan_mirror(objs).collect()}
    assert "gs://s-mirror/dir/ x é/" in mirror


def _priced(spark, rows):
    return spark.createDataFrame(
        [("n", f"w{i}", b, n, n, home) for i, (b, n, home) in enumerate(rows)],
        "namespace string, workspace_name string, usage_bytes bigint, n_files bigint, "
        "n_files_without_logs bigint, home string")


OPTION_ORDER = [("us", "nearline"), ("us", "coldline"), ("us", "archive"),
                ("us-central1", "standard"), ("us-central1", "nearline"),
                ("us-central1", "coldline"), ("us-central1", "archive")]


def _break_even(spark, b, n, home):
    rows = K.break_even_days(_priced(spark, [(b, n, home)])).collect()
    by = {(r.location, r.storage_type): r.break_even_day for r in rows}
    return [by[o] for o in OPTION_ORDER]


def test_break_even_days_by_hand(spark):
    gib = 2 ** 30
    assert _break_even(spark, 1000 * gib, 10000, "us") == [24, 48, 115, 100, 57, 61, 99]
    assert _break_even(spark, 1000 * gib, 10000, "us-central1") == [24, 48, 115, 1, 1, 15, 53]
    assert _break_even(spark, gib, 1000000, "us") == [None, None, None, 100, None, None, None]
    assert _break_even(spark, 0, 0, "us") == [1] * 7


def test_recommendations_by_hand(spark):
    gib = 2 ** 30
    rows = K.recommend_storage(_priced(spark, [(1000 * gib, 10000, "us")])).collect()
    got = {r.days: (r.location, r.storage_type) for r in rows}
    expected = {7: ("us", "standard"), 15: ("us", "standard"), 30: ("us", "nearline"),
                45: ("us", "nearline"), 60: ("us", "nearline"), 90: ("us", "nearline"),
                120: ("us", "coldline"), 150: ("us", "coldline"), 180: ("us", "coldline"),
                270: ("us-central1", "coldline"), 360: ("us-central1", "archive"),
                540: ("us-central1", "archive")}
    assert got == expected
    by_day = {r.days: r for r in rows}
    assert by_day[7].stay_cost == pytest.approx(26 / 30 * 7)
    empty = K.recommend_storage(_priced(spark, [(0, 0, "us")])).collect()
    assert {(r.location, r.storage_type) for r in empty} == {("us", "standard")}


def test_total_cost_by_hand(spark):
    gib = 2 ** 30
    curve = K.cost_curve(_priced(spark, [(1000 * gib, 10000, "us")]), minimum_duration=True,
                         fees=True).where("day in (1, 30, 550)").collect()
    got = {(r.location, r.storage_type, r.day): r.cost for r in curve}
    assert got[("us", "standard", 1)] == pytest.approx(0.966667, abs=1e-6)
    assert got[("us", "standard", 30)] == pytest.approx(26.1)
    assert got[("us", "nearline", 30)] == pytest.approx(20.483333, abs=1e-6)
    assert got[("us-central1", "archive", 550)] == pytest.approx(92.55)
    fees = {(r.location, r.storage_type): r.fees_total
            for r in K.transfer_fees(_priced(spark, [(1000 * gib, 10000, "us")])).collect()}
    assert fees[("us", "standard")] == pytest.approx(0.10)
    assert fees[("us-central1", "archive")] == pytest.approx(70.55)


def test_floor_offset_zero_drops_the_extra_day(spark):
    gib = 2 ** 30
    priced = _priced(spark, [(1000 * gib, 10000, "us")])
    prices = K.PriceTable(floor_offset=0)
    curve = K.cost_curve(priced, prices, minimum_duration=True).where(
        "day = 30 AND storage_type = 'nearline' AND location = 'us'").collect()
    assert curve[0].cost == pytest.approx(10.0)
    default = K.cost_curve(priced, minimum_duration=True).where(
        "day = 30 AND storage_type = 'nearline' AND location = 'us'").collect()
    assert default[0].cost == pytest.approx(10.0 / 30 * 31)
    closed = K.break_even_days(priced, prices)
    scanned = K.scan_break_even_days(K.exact_cost_curve(priced, prices))
    assert sorted(map(tuple, closed.collect()), key=repr) == \
        sorted(map(tuple, scanned.collect()), key=repr)


def test_retry_and_verification_by_hand(spark):
    from datetime import datetime as dt
    rows = [
        # Made-up log rows: "a" fails twice then succeeds, "b" fails with a tie
        # on start time broken by end time, "c" is never attempted.
        ("L", "gs://s/a", "gs://d/s/a", dt(2025, 1, 1), dt(2025, 1, 1, 0, 1), 10, None, "error", "x"),
        ("L", "gs://s/a", "gs://d/s/a", dt(2025, 1, 2), dt(2025, 1, 2, 0, 1), 10, 10, "OK", ""),
        ("L", "gs://s/b", "gs://d/s/b", dt(2025, 1, 3), dt(2025, 1, 3, 0, 5), 7, None, "error",
         "late, \"quoted\""),
        ("L", "gs://s/b", "gs://d2/s/b", dt(2025, 1, 3), dt(2025, 1, 3, 0, 1), 7, None, "skip",
         "early"),
    ]
    log = spark.createDataFrame(rows, "log_name string, source string, destination string, "
                                      "start_time timestamp, end_time timestamp, "
                                      "source_size bigint, bytes_transferred bigint, "
                                      "result string, description string")
    (retry,) = T.retry_failed_copies(log).collect()
    assert (retry.source, retry.n_attempts, retry.last_result, retry.last_description,
            retry.destination) == ("gs://s/b", 2, "error", 'late, "quoted"', "gs://d2/s/b")
    objs = spark.createDataFrame([("s", "gs://s/a", 10), ("s", "gs://s/b", 7),
                                  ("s", "gs://s/c", None), ("s", "gs://s/a", 10),
                                  ("t", "gs://t/z", 1)],
                                 "bucket_name string, path string, size_bytes bigint")
    got = {r.path: (r.n_attempts, r.status, r.size_matches)
           for r in T.copy_verification(objs, log).collect()}
    assert got == {"gs://s/a": (2, "copied", True), "gs://s/b": (2, "failed", None),
                   "gs://s/c": (0, "not_attempted", None)}
