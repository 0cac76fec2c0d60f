"""Physical-plan checks: pruning, no Python on the hot path, no cartesian products,
no window over row-level data without a partition key."""

from __future__ import annotations

import re

import pytest

from aewatch.operators import metrics
from aewatch.plans.inputs import Tables
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Order keys of windows that have no PARTITION BY (their first spec item is an order)."""
    found = []
    for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        first = spec.split(",")[0]
        if not spec.strip() or " ASC NULLS" in first or " DESC NULLS" in first:
            found.append(first.strip())
    return found


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_feature_plan_is_pruned_and_jvm_only(tables):
    plan = _plan(tables.features)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The written notes table is scanned without its text column.
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "note_text" not in schema, schema
    # Every window over note or mention rows is partitioned.
    assert "windowspecdefinition" in plan
    assert _unpartitioned_windows(plan) == []


def test_loader_filters_reach_the_scan(tables):
    plan = _plan(tables.raw_notes.transform(
        lambda raw: __import__("aewatch.sources.loaders", fromlist=["x"]).load_notes(raw)))
    assert "PushedFilters: [IsNotNull(patient_id), Not(EqualTo(patient_id,))" in plan


def test_extraction_is_one_narrow_stage(tables):
    plan = _plan(tables.annotated)
    assert "EvalPython" not in plan
    assert plan.count("Exchange") <= 1  # at most the spread of a single-file input


def test_metric_curves_avoid_single_task_windows(spark, tables):
    scored = metrics.standin_score(tables.features_table)
    plan = _plan(metrics.score_table(scored))
    # Only the per-range / per-bucket offset tables (one row per range) are
    # ordered without a partition key.
    for first in _unpartitioned_windows(plan):
        assert first.startswith(("_range#", "_b#")), first
