"""Physical plans: pruning, pushdown, per-group limits and no Python in the counting jobs."""

import os

from tests.conftest import tables
from transitlake.plans import flat_jobs, snapshot_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_lines_limit_each_hour_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan(snapshot_jobs.top_lines_per_hour(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in plan(flat_jobs.flat_top_lines_per_hour(spark, tables("sf0.001")))
