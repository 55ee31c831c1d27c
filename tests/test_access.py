"""Reads of files: class plans, forecasts and last access against plain Python; repairs of broken links."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stowage.operators.repairs import find_repairs
from stowage.plans import costs
from stowage.plans.storage import SNAPSHOT_TIME
from stowage.sources.snapshots import Snapshot
from stowage.streaming import object_reads
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.01"]
KINDS = ["standard", "nearline", "coldline", "archive"]
STORAGE = {"US": [".026", ".010", ".007", ".004"], "US-CENTRAL1": [".020", ".010", ".004", ".0012"]}
RETRIEVAL, READ, WRITE = [["0", ".01", ".02", ".05"], [".004", ".01", ".05", ".50"], [".05", ".10", ".10", ".50"]]
SNAPSHOT = datetime(2025, 1, 15, tzinfo=timezone.utc)


def utc(moment: datetime) -> datetime:
    return moment.astimezone(timezone.utc)


def reads(t: Snapshot) -> list:
    return list({r.read_id: r for r in t.object_reads.collect() if r.status in (200, 206)}.values())


def homes(t: Snapshot) -> dict[str, tuple]:
    usage = {(r.namespace, r.workspace_name): r.usage_bytes for r in t.bucket_usage.collect()}
    place = {r.bucket_name: r.location for r in t.bucket_locations.collect()}
    return {r.bucket_name: (r.namespace, r.workspace_name, usage[r.namespace, r.workspace_name], place[r.bucket_name])
            for r in t.workspaces.collect() if (r.namespace, r.workspace_name) in usage and place.get(r.bucket_name) in STORAGE}


def year_of(t: Snapshot, key: str) -> dict[str, list[int]]:
    out = defaultdict(lambda: [0, 0])
    for r in reads(t):
        if datetime(2024, 1, 15, tzinfo=timezone.utc) <= utc(r.read_time) < SNAPSHOT:
            out[r[key]][0] += 1
            out[r[key]][1] += r.bytes_sent or 0
    return out


def yearly(home: str, k: int, size: int, n: int, sent: int) -> tuple[Fraction, Fraction]:
    return (12 * Fraction(STORAGE[home][k]) * size / 2 ** 30,
            Fraction(RETRIEVAL[k]) * sent / 2 ** 30 + Fraction(READ[k]) * n / 10_000)


@pytest.mark.parametrize("folder", FOLDERS)
def test_storage_class_plan(spark, folder):
    t = Snapshot(spark, data_dir(folder))
    known, home, expected = year_of(t, "path"), homes(t), {}
    for r in t.objects.distinct().collect():
        if r.bucket_name in home and r.size_bytes is not None:
            now, (n, sent) = KINDS.index(r.storage_class.lower()), known[r.path]
            cost = [sum(yearly(home[r.bucket_name][3], k, r.size_bytes, n, sent)) + (k != now) * (
                Fraction(WRITE[k]) / 10_000 + Fraction(RETRIEVAL[now]) * r.size_bytes / 2 ** 30) for k in range(4)]
            best = min(range(4), key=lambda k: (cost[k], k != now, k))
            expected[r.path] = (r.storage_class, n, KINDS[best].upper(), float(cost[now] - cost[best]))
    got = {r.path: tuple(r)[1:] for r in costs.object_storage_class_plan(spark, data_dir(folder)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[p][:3] == expected[p][:3] and got[p][3] == pytest.approx(expected[p][3]) for p in got)
    assert len({r[2] for r in got.values()}) > 1 and min(r[3] for r in got.values()) >= 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_retrieval_forecast(spark, folder):
    t = Snapshot(spark, data_dir(folder))
    known, expected = year_of(t, "bucket_name"), {}
    for bucket, (namespace, name, usage, home) in homes(t).items():
        n, sent = known[bucket]
        parts = [yearly(home, k, usage, n, sent) for k in range(4)]
        best = min(range(4), key=lambda k: (sum(parts[k]), k))
        for k, (storing, reading) in enumerate(parts):
            expected[namespace, name, KINDS[k]] = (n, sent / 2 ** 30, float(reading), float(storing), float(storing + reading), k == best)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in costs.retrieval_cost_forecast(spark, data_dir(folder)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_last_access_of_late_repeated_and_restarted_input(spark):
    t = Snapshot(spark, data_dir("odd"))
    totals = defaultdict(lambda: [0, 0, None])
    for r in reads(t):
        row = totals[r.path]
        row[:] = row[0] + 1, row[1] + (r.bytes_sent or 0), max(row[2] or r.read_time, r.read_time)
    expected = {}
    for r in t.objects.select("path", "size_bytes", "time_created").distinct().collect():
        n, sent, last = totals[r.path]
        expected[r.path] = (r.size_bytes, n, sent, last, max(0, (SNAPSHOT - utc(max(last or r.time_created, r.time_created))).days))

    landing, run = tempfile.mkdtemp(prefix="stowage-reads-"), tempfile.mkdtemp(prefix="stowage-access-")
    part = F.pmod(F.xxhash64("read_id", "read_time"), F.lit(3))
    parts = [t.object_reads.where(part == k).orderBy(F.desc("read_time")) for k in range(3)]
    for number, rows in enumerate([parts[2], parts[0], parts[2].union(parts[1])]):
        rows.coalesce(1).write.parquet(f"{landing}/{number}")
        stream = object_reads.read_access_stream(spark, f"{landing}/*", 1)
        object_reads.start_access_totals(stream, f"{run}/sink", f"{run}/checkpoint").awaitTermination()
        if number == 0:  # As after a crash before the batch was recorded as done.
            for path in glob.glob(f"{run}/checkpoint/state/commits/*0*") + glob.glob(f"{run}/checkpoint/state/commits/.*0*.crc"):
                os.remove(path)
    got = object_reads.current_access(spark, f"{run}/sink", t.objects, SNAPSHOT_TIME).collect()
    assert {r.path: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_repairs_of_broken_references(spark):
    # Made-up files: one moved as a whole folder, one with two equal candidates, one logged, one gone.
    broken = ["gs://a/run/1/x.bam", "gs://a/run/1/x.bam", "gs://a/r/stdout", "gs://a/logged", "gs://a/other/gone", "gs://a/f//e"]
    listed = ["gs://b/in/run/1/x.bam", "gs://c/run/1/x.bam/", "gs://c/1/x.bam", "gs://b/r/stdout", "gs://c/r/stdout",
              "gs://c/r/stdout", "gs://b/gone", "gs://z//e"]
    log = [("gs://a/logged", "gs://y/2", "OK"), ("gs://a/logged", "gs://y/10", "OK"), ("gs://a/other/gone", "gs://y/3", "error")]
    got = find_repairs(spark.createDataFrame([(p,) for p in broken], "path string"),
                       spark.createDataFrame([(p,) for p in listed], "path string"),
                       spark.createDataFrame(log, "source string, destination string, result string")).collect()
    assert {tuple(r) for r in got} == {
        ("gs://a/run/1/x.bam", 2, "gs://b/in/run/1/x.bam", "path", 3, 1), ("gs://a/r/stdout", 1, None, None, 2, 2),
        ("gs://a/logged", 1, "gs://y/2", "log", None, None), ("gs://a/other/gone", 1, None, None, 0, 0),
        ("gs://a/f//e", 1, "gs://z//e", "path", 2, 1)}
