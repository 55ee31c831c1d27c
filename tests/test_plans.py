"""Physical plans: no cartesian or nested-loop joins and no Python."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from stowage.__main__ import table_jobs
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "InPandas", "InArrow")


@pytest.mark.parametrize("name", sorted(table_jobs()))
def test_plan_shape(spark, name):
    df = table_jobs()[name](spark, data_dir("sf0.01"))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    plan = text.getvalue()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)
