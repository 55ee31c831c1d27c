"""Audits of cleanups, readiness of sample sets and the impact of moves on small made-up files."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from stowage.operators.cleanup_audit import cleanup_outcomes, removal_totals, unexpected
from stowage.operators.cohorts import cohort_files, readiness
from stowage.plans import transfers
from tests.conftest import data_dir


def lines(folder: str) -> list[str]:
    found = []
    for name in glob.glob(f"{folder}/**/part-*", recursive=True):
        with open(name, encoding="utf-8", newline="\n") as file:
            found += file.read().split("\n")[:-1]
    return sorted(found)


def test_outcomes_of_a_cleanup(spark):
    def listing(*names):
        rows = [(b, f"gs://{b}/{n}", s) for b, n, s in names]
        return spark.createDataFrame(rows, "bucket_name string, path string, size_bytes bigint")

    workspaces = spark.createDataFrame([("n", "w", "b")], "namespace string, workspace_name string, bucket_name string")
    before = listing(("b", "gone", 5), ("b", "stays", 1), ("b", "lost", None), ("b", "lost", None), ("b", "left ", 7), ("x", "lost", 1))
    after = listing(("b", "stays", 1), ("b", "left ", 7), ("b", "left ", 7), ("b", "new", 2))
    paths = [("gs://b/gone",), ("gs://b/left ",), ("gs://b/left ",), ("gs://b/never",), (None,)]
    approved = spark.createDataFrame(paths, "path string")
    references = spark.createDataFrame([("gs://b/lost",), ("gs://b/lost",), ("gs://b/Lost",)], "path string")
    outcomes = cleanup_outcomes(before, after, approved, workspaces, references)
    assert {tuple(r)[2:] for r in outcomes.collect()} == {
        ("gs://b/gone", 5, "removed", 0), ("gs://b/lost", None, "lost", 2), ("gs://b/left ", 7, "left", 0)}
    assert unexpected(outcomes).count() == 2
    assert [tuple(r) for r in removal_totals(outcomes).collect()] == [("n", "w", 2, 5, 1, 1, 1)]
    exact = cleanup_outcomes(before, before.join(approved, "path", "left_anti"), approved, workspaces, references)
    assert unexpected(exact).isEmpty()
    assert cleanup_outcomes(before.limit(0), after.limit(0), approved, workspaces, references).isEmpty()


def test_states_of_cohort_files(spark):
    sets = [("n", "w", "s_set", "a", p) for p in ("gs://b/here", "gs://b/cold", "gs://b/none", "gs://b", "gs://o/x")]
    members = spark.createDataFrame([*sets, sets[0], ("n", "w", "s_set", "z", "gs://o/x")],
                                    "namespace string, workspace_name string, set_type string, set_name string, path string")
    log = [("gs://b/cold", "gs://v/1", 2 ** 30, "OK"), ("gs://b/cold", "gs://v/2", 1, "OK"), ("gs://b/none", "gs://v/3", 1, "error"),
           ("gs://b/here", "gs://v/4", 9, "OK")]
    files = cohort_files(members, spark.createDataFrame([("gs://b/here",), ("gs://b/here",)], "path string"),
                         spark.createDataFrame(log, "source string, destination string, source_size bigint, result string"),
                         spark.createDataFrame([("b",)], "bucket_name string"))
    assert {(r.path, r.state, r.archived_at) for r in files.where("set_name = 'a'").collect()} == {
        ("gs://b/here", "present", None), ("gs://b/cold", "archived", "gs://v/2"), ("gs://b/none", "missing", None),
        ("gs://b", "external", None), ("gs://o/x", "external", None)}
    assert {tuple(r)[3:] for r in readiness(files, 0.05).collect()} == {
        ("a", 5, 1, 1, 2, 1, 2 ** 30, 0.05, False), ("z", 1, 0, 0, 1, 0, 0, 0.0, True)}


def test_cohort_lists(spark):
    tables, out = data_dir("odd"), tempfile.mkdtemp(prefix="stowage-cohorts-")
    transfers.write_cohort_readiness(spark, tables, out)
    totals = transfers.cohort_readiness(spark, tables).agg(F.sum("n_archived"), F.sum("n_missing")).first()
    assert (len(lines(f"{out}/restore")), len(lines(f"{out}/missing"))) == tuple(totals)


def test_move_impact_for_a_tag_of_the_caller(spark):
    tables, out = data_dir("sf0.01"), tempfile.mkdtemp(prefix="stowage-impact-")
    transfers.write_move_impact(spark, tables, f"{out}/archive")
    transfers.write_move_impact(spark, tables, f"{out}/none", tag="no such tag")
    people = transfers.archive_move_impact(spark, tables).count()
    assert len([n for n in lines(f"{out}/archive") if not n.startswith("namespace\t")]) == people > 0
    assert not [n for n in lines(f"{out}/none") if not n.startswith("namespace\t")]
