"""Physical plans stay JVM-side, pairwise-free and pushed down to the scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adplan.plans import features, history, reach, requests

SLOW_OR_PAIRWISE = re.compile(
    r"PythonUDF|BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin"
)
#: A window definition that starts with its order or frame has no partition column.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\((?:specifiedwindowframe|[^,()]* (?:ASC|DESC) )")

JOBS = [
    reach.keyword_reach,
    reach.tactics_without_reach,
    history.known_values,
    requests.route_requests,
    requests.keyword_plan_warm,
    requests.goal_attainment,
    features.split_interactions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udfs_pairs_or_global_windows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not SLOW_OR_PAIRWISE.findall(plan)
    assert not UNPARTITIONED_WINDOW.findall(plan)


def test_the_window_pattern_finds_a_global_window(spark):
    rows = spark.range(9).withColumn("part", F.col("id") % 2)
    total = lambda window: _plan(rows.withColumn("n", F.sum("id").over(window)))
    assert UNPARTITIONED_WINDOW.search(total(Window.orderBy("id")))
    assert not UNPARTITIONED_WINDOW.search(total(Window.partitionBy("part").orderBy("id")))


def test_category_filter_and_projection_reach_the_scan(spark, sf001):
    plan = reach.keyword_reach(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    targeting_scan = [line for line in plan.splitlines() if "kw_targeting" in line and "FileScan" in line]
    assert targeting_scan
    scan = targeting_scan[0]
    assert "EqualTo(camp_category,food)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*(?:<[^>]*>)?[^>]*)>", scan).group(1)
    assert "line_item_id" not in read_schema and "setup_at" not in read_schema
