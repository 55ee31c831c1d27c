"""The writing jobs: every output lands where documented and says the same as the query."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from stowage.plans import costs, inventory, storage, transfers
from tests.conftest import data_dir


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"stowage-{prefix}-")


def _lines(folder: str) -> list[str]:
    out = []
    for f in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True):
        with open(f, encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_cost_report_tables(spark):
    tables, out = data_dir("odd"), fresh("costs")
    assert costs.write_cost_report(spark, tables, out) == ["information", "recommendations",
                                                            "break_even"]
    full = costs.write_cost_report(spark, tables, fresh("costs-full"), full=True)
    assert len(full) == 12
    info = spark.read.option("sep", "\t").option("header", True).csv(f"{out}/information")
    assert info.count() == costs.workspace_cost_information(spark, tables).count()


def test_report_and_agenda_files(spark):
    tables = data_dir("odd")
    report_dir, agenda_dir = fresh("report"), fresh("agenda")
    storage.write_storage_report(spark, tables, report_dir)
    lines = _lines(report_dir)
    assert lines[0].split("\t")[:3] == ["namespace", "workspace", "bucket"]
    assert len(lines) == storage.storage_report(spark, tables).count() + 1
    storage.write_archive_agenda(spark, tables, agenda_dir)
    agenda = storage.archive_agenda(spark, tables)
    assert sorted(_lines(agenda_dir)) == sorted(
        "\t".join(r) for r in agenda.select("bucket", "destination", "namespace",
                                            "workspace_name").collect())


def test_transfer_files(spark):
    tables = data_dir("odd")
    manifests, recon = fresh("manifests"), fresh("recon")
    transfers.write_archive_manifests(spark, tables, manifests)
    plan = transfers.plan_archive_copies(spark, tables)
    assert sorted(csv.reader(_lines(manifests))) == sorted([r.source, r.destination] for r in plan.collect())
    transfers.write_copy_reconciliation(spark, tables, recon)
    copied = transfers.copied_sources(spark, tables)
    assert sorted(_lines(f"{recon}/copied_sources")) == sorted(r.source for r in copied.collect())
    assert len(_lines(f"{recon}/restore")) == transfers.restore_plan_from_log(spark, tables).count()


def test_listing_files(spark):
    tables, out = data_dir("odd"), fresh("listings")
    inventory.write_bucket_listings(spark, tables, out)
    listing = inventory.bucket_listing(spark, tables)
    assert sorted(_lines(f"{out}/paths")) == sorted(r.path for r in listing.collect())
    sizes = csv.reader(_lines(f"{out}/sizes"))
    expected = inventory.bucket_listing(spark, tables).select("size_bytes", "path").collect()
    assert sorted(sizes) == sorted(["" if r.size_bytes is None else str(r.size_bytes), r.path] for r in expected)
