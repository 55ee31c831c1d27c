"""Reports for the namespaces and tags of a configuration file."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pytest

from stowage.__main__ import main
from stowage.plans import storage
from stowage.sources.snapshots import Snapshot
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cost_by_tag(spark, folder):
    t = Snapshot(spark, data_dir(folder))
    workspaces = t.workspaces.collect()
    namespaces, tags = sorted({r.namespace for r in workspaces})[1:], ["archive", "Archive", "storage", "unheard of", "archive"]
    config = os.path.join(tempfile.mkdtemp(prefix="stowage-config-"), "config.json")
    with open(config, "w", encoding="utf-8") as f:
        json.dump({"tags": tags, "namespaces": [*namespaces, namespaces[0]]}, f, indent=2)
    bytes_and_cost = {(r.namespace, r.workspace): (r.storage_bytes or 0, r.cost_per_month or 0)
                      for r in storage.storage_report(spark, data_dir(folder)).collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in workspaces:
        own = json.loads(r.attributes).get("tag:tags", {}).get("items", [])
        for tag in {tag for tag in own if tag in tags} or {None}:
            if r.namespace in namespaces:
                row = expected[r.namespace, tag]
                row[:] = row[0] + 1, *(a + b for a, b in zip(row[1:], bytes_and_cost[r.namespace, r.workspace_name], strict=True))
    got = {tuple(r)[:2]: list(r)[2:] for r in storage.storage_cost_by_tag(spark, data_dir(folder), config).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    one = storage.storage_cost_by_tag(spark, data_dir(folder), config, namespaces[:1]).collect()
    assert {tuple(r)[:2] for r in one} == {k for k in expected if k[0] == namespaces[0]}

    out = tempfile.mkdtemp(prefix="stowage-report-")
    main(["configured-report", data_dir(folder), out, "--config", config])
    report = spark.read.option("sep", "\t").option("header", True).csv(f"{out}/report")
    assert report.columns[-5:] == ["tag_archive", "tag_archive_2", "tag_storage", "tag_unheard_of", "no_tags"]
    assert report.count() == sum(r.namespace in namespaces for r in workspaces)
