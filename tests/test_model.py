"""Splits, folds, scaler, metrics fixtures and the small-settings training run."""

from __future__ import annotations

import dataclasses
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG
from aewatch.operators import metrics, model, splits
from aewatch.plans import jobs, training
from aewatch.plans.inputs import Tables
from conftest import data_dir

SMALL = dataclasses.replace(
    DEFAULT_CONFIG, n_search=2,
    search_space={**DEFAULT_CONFIG.search_space, "n_trees": (4, 6)})


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"), SMALL)


def test_metric_fixture(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")
    assert metrics.roc_auc(scored).first()[0] == pytest.approx(0.75)
    assert metrics.average_precision(scored).first()[0] == pytest.approx(0.833333, abs=1e-6)
    assert metrics.brier_score(scored).first()[0] == pytest.approx(0.158125)
    cm = metrics.confusion_matrix(scored).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (2, 0, 1, 1)
    roc = [(r["fpr"], r["tpr"]) for r in metrics.roc_curve(scored).orderBy("point_no").collect()]
    assert roc[0] == (0.0, 0.0) and roc[-1] == (1.0, 1.0)
    pr = metrics.pr_curve(scored).orderBy("point_no").collect()
    assert (pr[-1]["recall"], pr[-1]["precision"]) == (0.0, 1.0)
    assert [r["threshold"] for r in pr[:-1]] == [0.35, 0.4, 0.8]


def test_precision_recall_without_positives(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4), (0, 0.8)], "y int, s double")
    points = [tuple(r) for r in metrics.pr_curve(scored).orderBy("point_no").collect()]
    assert points == [(0, 0.8, 0.0, None), (1, None, 1.0, 0.0)]


def test_metrics_match_brute_force(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 400)
    s = np.round(rng.random(400), 1)
    scored = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double")
    pos, neg = s[y == 1], s[y == 0]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert metrics.roc_auc(scored).first()[0] == pytest.approx(auc)
    ap, prev = 0.0, 0.0
    for v in sorted(set(s), reverse=True):
        tp, fp = np.sum((s >= v) & (y == 1)), np.sum((s >= v) & (y == 0))
        ap += (tp / len(pos) - prev) * tp / (tp + fp)
        prev = tp / len(pos)
    assert metrics.average_precision(scored).first()[0] == pytest.approx(ap)
    cal = {r["bin"]: r["n"] for r in metrics.calibration_curve(scored).collect()}
    want = {}
    for v in s:
        b = max(0, math.ceil(round(v * 10, 9)) - 1)
        want[b] = want.get(b, 0) + 1
    assert cal == want


def test_stratified_split_exact_and_stable(spark, tables):
    f = tables.features_table
    a = splits.stratified_split(f, SMALL)
    n = f.count()
    test = a.where(F.col("split") == "test")
    assert test.count() == math.ceil(0.2 * n)
    for cls, cnt in f.groupBy("target").count().collect():
        got = test.where(F.col("target") == cls).count()
        assert abs(got - 0.2 * cnt) <= 1
    b = splits.stratified_split(f.repartition(3), SMALL)
    key = lambda df: sorted(map(tuple, df.select("note_id", "split").collect()))
    assert key(a) == key(b)


def test_patient_split_and_folds(spark, tables):
    f = tables.features_table
    ps = splits.patient_split(f, SMALL)
    sides = ps.groupBy("patient_id").agg(F.count_distinct("split").alias("k"))
    assert sides.where(F.col("k") > 1).count() == 0
    n_pat = f.select("patient_id").distinct().count()
    n_test = ps.where(F.col("split") == "test").select("patient_id").distinct().count()
    assert abs(n_test - 0.2 * n_pat) <= 1
    folds = splits.group_folds(f, SMALL)
    assert folds.count() == n_pat
    assert sorted(r[0] for r in folds.select("fold").distinct().collect()) == [0, 1, 2, 3, 4]


def test_standardize_population_stats(spark, tables):
    out = model.standardize(tables.features_table, None, SMALL)
    stats = out.agg(F.avg("age").alias("m"), F.stddev_pop("age").alias("s"),
                    F.max(F.abs("has_Letrozole")).alias("z")).first()
    assert stats["m"] == pytest.approx(0.0, abs=1e-9)
    assert stats["s"] == pytest.approx(1.0, abs=1e-9)


def test_untrainable_skips(spark):
    one_class = spark.createDataFrame([("n1", "p1", 0)], "note_id string, patient_id string, target int")
    run = training.train(one_class, SMALL)
    assert not run.trained


def test_batch_run_summary(spark):
    row = jobs.run_risk_batch_run(spark, data_dir("sf0.001"), SMALL).first()
    assert row["n_feature_rows"] == row["n_notes"]
    assert row["trained"] == (row["roc_auc"] is not None)


def test_recorded_run_serves_only_the_very_same_rows(spark, tables):
    rows = tables.features_table
    first = training.load_or_train(rows, "folder", SMALL)
    again = training.load_or_train(rows.repartition(3), "folder", SMALL)
    assert again.model_path == first.model_path
    key = lambda df: sorted(map(str, df.collect()))
    assert key(again.test) == key(first.test) and key(again.scored) == key(first.scored)
    changed = training.load_or_train(rows.withColumn("age", F.col("age") + 1), "folder", SMALL)
    assert changed.model_path != first.model_path


def test_large_training_sets_are_learnt_by_many_tasks():
    assert [model._partitions(n) for n in (0, 20_000, 270_000, 3_000_000, 12_000_000)] == [1, 1, 11, 12, 24]
