"""Physical plans stay on the JVM: no Python evaluation, no forced broadcasts."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from feedlens.plans import batch, columns, delivery, ingest, questions, recovery, steps, trends

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

def jobs():
    found = []
    for module in (questions, columns, delivery, ingest, steps, batch, trends, recovery):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and returns_frame:
                found.append((name, fn))
    return found


@pytest.mark.parametrize("name,job", jobs(), ids=[n for n, _ in jobs()])
def test_plan_has_no_python_and_no_hint(spark, sf001, name, job):
    df = job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    logical = df._jdf.queryExecution().logical().toString()
    assert "broadcast" not in logical.lower()


def test_every_job_is_checked():
    assert len(jobs()) >= 40


@pytest.mark.parametrize("job", [questions.median_followers_by_age_group, questions.median_followers_by_join_year])
def test_medians_join_authors_and_posts_once(spark, sf01, job):
    df = job(spark, sf01)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Join \[ind#", final)) == 1, final
