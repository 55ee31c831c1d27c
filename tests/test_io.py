"""Readers, writers, the inventory merge and the streams, round-tripped on disk.

Raw files here are made up for the tests or derived from the snapshot tables.
"""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from stowage.operators import transfers as T
from stowage.plans import storage
from stowage.sources import copy_logs, inventory_table
from stowage.sources.snapshots import Snapshot
from stowage.streaming import copy_logs as copy_stream
from tests.conftest import data_dir


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"stowage-{prefix}-")


def test_copy_log_reader_by_header_name_with_quarantine(spark):
    folder = fresh("logs")
    # Made-up log: columns in an unusual order, a quoted comma, an embedded
    # line break, an empty quoted description and a row with a bad size.
    text = ('Result,Description,Source,Destination,Start,End,Md5,UploadId,Source Size,'
            'Bytes Transferred\n'
            'OK,"",gs://s/a,gs://d/s/a,2025-01-01T00:00:00.000001Z,'
            '2025-01-01T00:00:01.000000Z,abc==,,10,10\n'
            'error,"timed out, ""twice""\nthen gave up","gs://s/b,c",gs://d/s/b,'
            '2025-01-02T00:00:00.000000Z,2025-01-02T00:00:00.500000Z,,,5,\n'
            'OK,"",gs://s/x,gs://d/s/x,2025-01-03T00:00:00.000000Z,'
            '2025-01-03T00:00:00.000000Z,,,12kb,0\n')
    with open(os.path.join(folder, "s-to-d.gsutil_copy_log.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    good, bad = copy_logs.read_copy_logs(spark, folder)
    rows = sorted(good.collect(), key=lambda r: r.source)
    assert [r.source for r in rows] == ["gs://s/a", "gs://s/b,c"]
    a, b = rows
    assert a.log_name == "s-to-d.gsutil_copy_log.csv" and a.description == "" and a.md5 == "abc=="
    assert a.upload_id is None and a.source_size == 10 and a.bytes_transferred == 10
    assert str(a.start_time) == "2025-01-01 00:00:00.000001"
    assert b.description == 'timed out, "twice"\nthen gave up' and b.bytes_transferred is None
    assert [r.source for r in bad.collect()] == ["gs://s/x"]


def test_copy_logs_of_one_folder_may_order_their_columns_differently(spark):
    # Made-up logs; the second one also has a time that can't be read.
    folder, out = fresh("logs"), fresh("ingest")
    names = ["Source", "Destination", "Start", "End", "Md5", "UploadId", "Source Size", "Bytes Transferred",
             "Result", "Description"]
    row = {"Source": "gs://s/a", "Destination": "gs://d/a", "Start": "2025-01-01T00:00:00Z",
           "End": "2025-01-01T00:00:01Z", "Source Size": "7", "Bytes Transferred": "7", "Result": "OK"}
    for log, order in (("one.csv", names), ("two.csv", [*reversed(names), "Extra"])):
        late = {**row, "Source": "gs://s/late", "Start": "yesterday"} if log == "two.csv" else row
        lines = [",".join(order)] + [",".join(r.get(n, "") for n in order) for r in (row, late)]
        with open(os.path.join(folder, log), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    rows = copy_logs.ingest_copy_logs(spark, folder, out).collect()
    assert {(r.log_name, r.source, r.destination, r.source_size) for r in rows} == {
        ("one.csv", "gs://s/a", "gs://d/a", 7), ("two.csv", "gs://s/a", "gs://d/a", 7)}
    assert [(r.log_name, r.source, r.start_time) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [
        ("two.csv", "gs://s/late", "yesterday")]


def test_workspaces_with_invalid_attributes_are_quarantined(spark):
    # The invalid attributes are made up for this test.
    tables, out = fresh("tables"), fresh("snapshot")
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/workspaces.parquet").orderBy("workspace_id").limit(4)
    first, second, third, _ = (r.workspace_id for r in rows.collect())
    broken = F.when(F.col("workspace_id") == first, "[1]").when(F.col("workspace_id") == second, "{no json")
    kept = F.when(F.col("workspace_id") != third, F.col("attributes"))
    rows.withColumn("attributes", F.coalesce(broken, kept)).write.parquet(f"{tables}/workspaces.parquet")
    good = storage.write_workspace_snapshot(spark, tables, out)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert {first, second} <= {r.workspace_id for r in bad.collect()}
    assert good.count() + bad.count() == 4


def test_inventory_merge_is_idempotent_and_order_free(spark):
    objects = Snapshot(spark, data_dir("odd")).objects
    parts = [objects.where(F.abs(F.xxhash64("path")) % 3 == i) for i in range(3)]
    one, two = fresh("inv1"), fresh("inv2")
    for p in parts:
        inventory_table.merge_listing(spark, one, p)
    for p in [parts[2], objects, parts[0], parts[2]]:
        inventory_table.merge_listing(spark, two, p)
    a = inventory_table.read_inventory(spark, one)
    b = inventory_table.read_inventory(spark, two)
    assert a.count() == objects.select("path").distinct().count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _forget_last_commit(checkpoint: str) -> None:
    """Remove the newest batch commit (and its checksum) this test's stream wrote."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _landing(spark, df, folder, parts):
    """Split ``df`` into several Parquet files in ``folder`` (one per part)."""
    for i in range(parts):
        df.where(F.abs(F.xxhash64("path" if "path" in df.columns else "source")) % parts == i) \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
        for f in glob.glob(f"{folder}/part={i}/*.parquet"):
            os.replace(f, f"{folder}/batch-{i:03d}.parquet")


def test_copy_log_stream_counts_each_row_once(spark):
    log = Snapshot(spark, data_dir("odd")).copy_log
    landing, run, staged = fresh("log-landing"), fresh("log-stream"), fresh("log-staged")
    _landing(spark, log, staged, 3)
    files = sorted(glob.glob(f"{staged}/batch-*.parquet"))

    def run_once():
        stream = copy_stream.read_copy_log_stream(spark, f"{landing}/batch-*.parquet", 1)
        copy_stream.start_copy_totals(stream, f"{run}/sink", f"{run}/ckpt").awaitTermination()

    os.link(files[0], os.path.join(landing, os.path.basename(files[0])))
    run_once()
    _forget_last_commit(f"{run}/ckpt/state")
    for f in files[1:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run_once()
    got = copy_stream.current_totals(spark, f"{run}/sink")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, T.copy_summary(log).collect()))
