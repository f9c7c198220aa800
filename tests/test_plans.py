"""Physical plans stay JVM-side and read only the columns they need."""

from __future__ import annotations

import os
import re

import pytest

from interactome import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    "report_observations", "prey_run_means", "prey_lengths", "split_mismatches", "run_summary",
    "prey_sets", "exclusive_intersections", "rank_intersections", "bait_pair_shared_preys",
    "panel_bait_overlap", "top_scored_preys_per_bait", "hit_counts_by_threshold", "membership_matrix",
    "approx_distinct_preys_per_bait", "approx_run_intensity_quantiles", "reexported_runs",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_scan_is_pruned(spark, data_root):
    plan = _plan(jobs.prey_run_means(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for schema in schemas:
        assert "genes" not in schema and "precursor_id" not in schema and "av_log2_quantity" not in schema


def test_score_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.filter_hits(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(score), GreaterThanOrEqual(score,0.75)]" in plan, plan


def test_top_k_windows_are_limited_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.top_scored_preys_per_bait(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan, plan


@pytest.mark.parametrize("name", ["prey_run_matrix", "membership_matrix"])
def test_dense_outputs_are_equi_joins(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_dense_matrix_is_expanded_after_the_last_shuffle(spark, data_root):
    plan = _plan(jobs.prey_run_matrix(spark, os.path.join(data_root, "sf0.001")))
    above = plan[: plan.index("Generate posexplode(")]
    assert "Exchange" not in above and "Join" not in above, plan


def test_repeated_rows_are_counted_after_the_shuffle(spark, data_root):
    plan = _plan(jobs.repeated_report_rows(spark, os.path.join(data_root, "sf0.001")))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):], plan
