"""Jobs over tiny tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import json
import tempfile

import pytest

from stowage.operators import references as R
from stowage.operators import transfers as T
from stowage.plans import storage
from stowage.sources.snapshots import SCHEMAS


def write_tables(spark, **tables) -> str:
    """A snapshot folder; tables that aren't given are empty, and so are missing columns."""
    folder = tempfile.mkdtemp(prefix="stowage-worked-")
    for name, schema in SCHEMAS.items():
        columns = [c.split()[0] for c in schema.split(", ")]
        rows = [tuple(row.get(c) for c in columns) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def workspace(name: str, tags: list[str], **more) -> dict:
    attributes = {"tag:tags": {"itemsType": "AttributeValue", "items": tags}} if tags else {}
    return {"workspace_id": name, "namespace": "lab", "workspace_name": name, "bucket_name": f"fc-{name}",
            "access_level": "OWNER", "created_by": "a@b", "attributes": json.dumps(attributes)} | more


def test_archive_candidates(spark):
    tib = 2 ** 40
    folder = write_tables(
        spark,
        workspaces=[workspace("old", ["archive"]), workspace("live", []),
                    workspace("shut", ["archive"], access_level="NO ACCESS"), workspace("new", ["archive"])],
        bucket_usage=[{"namespace": "lab", "workspace_name": w, "usage_bytes": 2 * tib} for w in ("old", "live", "shut")],
        bucket_locations=[{"bucket_name": "fc-old", "location_type": "region", "location": "US-CENTRAL1"}],
        objects=[{"bucket_name": "fc-old", "path": "gs://fc-old/a", "size_bytes": 2 * tib, "generation": 1}])
    rows = {r.workspace_name: r for r in storage.archive_candidates(spark, folder).collect()}
    assert set(rows) == {"old", "new"}
    old, new = rows["old"], rows["new"]
    # Two tebibytes in one region cost 20 dollars each a month.
    assert (old.bucket, old.storage_bytes, old.cost_per_month) == ("fc-old", 2 * tib, pytest.approx(40.0))
    # A year in the archive class is the cheapest way to keep them, and cheaper than staying.
    assert old.rec_storage_type == "archive" and old.rec_difference < 0
    assert new.storage_bytes is None


def test_rewritten_references(spark):
    references = spark.createDataFrame(
        [("lab", "w", "sample", "s1", "cram", p) for p in ("gs://a/1", "gs://a/2", "gs://a/3", "gs://a/3", "gs://a/4/")],
        "namespace string, workspace_name string, entity_type string, entity_name string, attribute string, path string")
    log = spark.createDataFrame(
        [("gs://a/1", "gs://z/a/1", "OK"), ("gs://a/1", "gs://y/a/1", "OK"), ("gs://a/2", "gs://z/a/2", "error"),
         ("gs://a/3", "gs://z/a/3", "error"), ("gs://a/3", "gs://z/a/3", "OK"), ("gs://a/4", "gs://z/a/4", "OK")],
        "source string, destination string, result string")
    got = sorted((r.path, r.new_path, r.moved) for r in T.rewrite_references(references, log).collect())
    assert got == [("gs://a/1", "gs://z/a/1", True), ("gs://a/2", "gs://a/2", False), ("gs://a/3", "gs://z/a/3", True),
                   ("gs://a/3", "gs://z/a/3", True), ("gs://a/4/", "gs://a/4/", False)]


def test_broken_and_foreign_references(spark):
    spaces = spark.createDataFrame([("lab", "a", "fc-a"), ("lab", "b", "fc-b")],
                                   "namespace string, workspace_name string, bucket_name string")
    paths = ["gs://fc-a/there", "gs://fc-a/gone", "gs://fc-b/there", "gs://fc-b/gone", "gs://elsewhere/x"]
    references = spark.createDataFrame([("lab", "a", "sample", "s", "file", p) for p in paths],
                                       ", ".join(f"{c} string" for c in R.REF_COLUMNS))
    objects = spark.createDataFrame([("gs://fc-a/there",), ("gs://fc-b/there",)], "path string")
    broken = R.broken_references(references, spaces, objects).collect()
    assert sorted(r.path for r in broken) == ["gs://fc-a/gone", "gs://fc-b/gone"]
    foreign = R.cross_workspace_references(references, spaces, objects).collect()
    assert sorted((r.path, r.target_listed) for r in foreign) == [("gs://fc-b/gone", False), ("gs://fc-b/there", True)]


def test_unreadable_attributes_stop_the_job(spark):
    entities = spark.createDataFrame([("lab", "w", "sample", "s", '{"file": "gs://b/x"')],
                                     SCHEMAS["entities"])
    with pytest.raises(Exception, match="MALFORMED|Malformed|malformed"):
        R.entity_attribute_references(entities).collect()


def test_lists_flatten_at_any_depth(spark):
    deep = "gs://b/0"
    for k in range(1, 14):
        deep = [f"gs://b/{k}", deep, [], 5]
    entities = spark.createDataFrame([("lab", "w", "sample", "s", json.dumps({"files": deep}))], SCHEMAS["entities"])
    got = [r.path for r in R.entity_attribute_references(entities).collect()]
    assert got == [f"gs://b/{k}" for k in range(13, -1, -1)]


def test_command_line_options_reach_their_job(monkeypatch):
    from stowage import __main__ as command
    seen = {}

    def agenda(spark, tables_dir, out_dir, tag="archive", destination="cold", namespaces=None):
        seen.update(tag=tag, destination=destination, namespaces=namespaces)

    monkeypatch.setitem(command.WRITERS, "agenda", agenda)
    monkeypatch.setattr(command, "build_session", lambda: None)
    command.main(["agenda", "in", "out", "--tag", "keep", "--namespace", "a", "--namespace", "b"])
    assert seen == {"tag": "keep", "destination": "cold", "namespaces": ["a", "b"]}
    with pytest.raises(SystemExit):
        command.main(["agenda", "in", "out", "--keep", "bam"])
