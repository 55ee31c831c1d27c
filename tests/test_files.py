"""Platform file readers and exports, round-tripped through fresh folders.

All files here are made up for the tests.
"""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from stowage.operators import exports as X
from stowage.operators import inventory as I
from stowage.sources import entity_tables as ET
from stowage.sources.snapshots import Snapshot
from tests.conftest import data_dir


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"stowage-{prefix}-")


def test_entity_tables_of_one_folder_are_put_together_by_name(spark):
    folder = fresh("tables")
    for name, text in (("a.tsv", "entity:sample_id\tcram\tage\ns1\tgs://b/1\t7\n"),
                       ("b.tsv", "entity:sample_id\tage\tcram\ns2\t8\tgs://b/2\n"),
                       ("c.tsv", "entity:sample_id\tnote\ns3\tx\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = ET.read_entity_table(spark, folder).select("`entity:sample_id`", "cram", "age", "note").collect()
    assert sorted(tuple(r) for r in rows) == [("s1", "gs://b/1", "7", None), ("s2", "gs://b/2", "8", None),
                                              ("s3", None, None, "x")]


def test_entity_table_tsv(spark):
    folder = fresh("tsv")
    with open(os.path.join(folder, "sample.tsv"), "w", encoding="utf-8") as f:
        f.write("entity:sample_id\tbam\tnote\nS1\tgs://b/1.bam\t a, b \nS2\t\tñ\n")
    rows = ET.read_entity_table(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("S1", "gs://b/1.bam", " a, b "), ("S2", None, "ñ")]


def test_entity_set_zip_reads_only_its_member(spark):
    folder = fresh("zip")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("sample_set_entity.tsv", "entity:sample_set_id\tname\nSET1\tfirst\nSET2\t\n")
        z.writestr("sample_set_membership.tsv", "membership:sample_set_id\tsample\nSET1\tS1\n")
    with open(os.path.join(folder, "sets.zip"), "wb") as f:
        f.write(buf.getvalue())
    rows = ET.read_entity_set_zips(spark, folder, "sample_set").collect()
    assert sorted((r.entity_name, r.attribute, r.value) for r in rows) == \
        [("SET1", "name", "first"), ("SET2", "name", "")]


def test_export_tables_round_trip(spark):
    t = Snapshot(spark, data_dir("odd"))
    long_rows = X.export_entity_tables(t.export_requests, t.entities)
    out = fresh("export")
    ET.write_entity_tables(long_rows, out)
    expected = {}
    for r in long_rows.collect():
        key = (r.namespace, r.workspace_name, r.entity_type)
        expected.setdefault(key, {}).setdefault(r.entity_name, {})
        if r.attribute is not None:
            expected[key][r.entity_name][r.attribute] = "" if r.value is None else r.value
    assert expected
    written = spark.read.text(out).select(
        "namespace", "workspace_name", "entity_type", "value",
        F.col("_metadata.file_path").alias("file")).collect()
    by_file = {}
    for r in written:
        by_file.setdefault((r.namespace, r.workspace_name, r.entity_type, r.file), []).append(
            r.value)
    got = {}
    for (ns, wn, et, _), lines in by_file.items():
        header = [ln for ln in lines if ln.startswith("entity:")]
        assert len(header) == 1 and lines[0] == header[0]
        keys = header[0].split("\t")[1:]
        for line in lines[1:]:
            cells = line.split("\t")
            got.setdefault((ns, wn, et), {})[cells[0]] = {
                k: v for k, v in zip(keys, cells[1:]) if v != "" or k in
                expected[(ns, wn, et)].get(cells[0], {})}
    assert {k: {n: {a: v for a, v in c.items()} for n, c in t.items()} for k, t in got.items()} \
        == expected


def test_path_set_operations_and_sizes(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",), ("z",)], "path string")
    b = spark.createDataFrame([("y",), ("w",)], "path string")
    assert sorted(r.path for r in I.path_difference(a, b).collect()) == ["x", "z"]
    assert [r.path for r in I.path_intersection(a, b).collect()] == ["y"]
    objs = spark.createDataFrame([("y", 5), ("y", 5), ("z", None)], "path string, size_bytes bigint")
    sized = {r.path: r.size_bytes for r in I.attach_sizes(b, objs).collect()}
    assert sized == {"y": 5, "w": None}


def test_export_escapes_control_characters(spark):
    rows = spark.createDataFrame(
        # Made-up cells holding a tab, a line break and a backslash.
        [("n", "w", "sample", "S1", "note", "a\tb\nc\\d"), ("n", "w", "sample", "S2", None, None)],
        "namespace string, workspace_name string, entity_type string, entity_name string, "
        "attribute string, value string")
    out = fresh("escape")
    ET.write_entity_tables(rows, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(["entity:sample_id\tnote", "S1\ta\\tb\\nc\\\\d", "S2\t"])


def test_copy_log_without_needed_headers_is_rejected(spark):
    import pytest
    from stowage.sources import copy_logs
    folder = fresh("badlog")
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write("Source,Destination\ngs://a,gs://b\n")
    with pytest.raises(ValueError, match="header"):
        copy_logs.read_copy_logs(spark, folder)


def test_command_line_writes_a_job(spark, capsys):
    from stowage.__main__ import main
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "tag_matrix" in names and "cleanup" in names
    out = os.path.join(fresh("cli"), "tags")
    main(["tag_matrix", data_dir("odd"), out])
    back = spark.read.option("sep", "\t").option("header", True).csv(out)
    assert back.columns == ["namespace", "workspace_name", "tag_archive", "tag_archive_2",
                            "tag_storage", "tag_cleanup_opt_out"]
    assert back.count() == Snapshot(spark, data_dir("odd")).workspaces.count()
