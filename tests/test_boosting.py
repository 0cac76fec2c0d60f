"""The in-memory learner against Spark's own, and its average precision against the metric job."""

from __future__ import annotations

import dataclasses
import itertools

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG
from aewatch.operators import boosting, features, metrics, model


def made_up_rows(n: int = 600):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 12, n), rng.integers(0, 8, n), rng.integers(0, 5, n)]).astype(float)
    odds = 0.5 * x[:, 0] - 0.4 * x[:, 1] + np.where(np.isin(x[:, 2], (1, 4)), 2.0, 0.0) - 2
    return x, (rng.random(n) < 1 / (1 + np.exp(-odds))).astype(int)


def test_scores_equal_sparks_learner(spark):
    """Without sampling both learners grow the same trees."""
    x, y = made_up_rows()
    weight = np.where(y == 1, 1.5, 1.0)
    rows = [(*map(float, r), int(c), float(w)) for r, c, w in zip(x, y, weight)]
    table = spark.createDataFrame(rows, "a double, b double, c double, label int, w double").coalesce(1)
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(table)
    spark_model = GBTClassifier(maxIter=8, stepSize=0.1, maxDepth=3, maxBins=32, weightCol="w", seed=1).fit(data)
    want = np.array([r[0] for r in spark_model.transform(data).select(
        vector_to_array("probability")[1]).collect()])
    binned = boosting.bin_columns(np.column_stack([x, np.zeros(len(x))]), 3, 32)
    sums = boosting.boosted_scores(binned, 32, 3, y, weight, 8, 0.1, 3, 1.0, 1.0, 0.0, 1, 1)
    got = 1 / (1 + np.exp(-2 * sums))
    assert np.mean(np.abs(got - want) < 1e-6) > 0.95


def test_categories_are_split_by_their_mean():
    x, y = made_up_rows()
    only = np.column_stack([x[:, 2]]).astype(np.int64)
    sums = boosting.boosted_scores(only, 5, 0, y, np.ones(len(y)), 1, 0.1, 1, 1.0, 1.0, 0.0, 1, 1)
    high = {c for c in range(5) if sums[only[:, 0] == c][0] == sums.max()}
    # The best of all ways to part the categories in two, by squared error.
    error = lambda part: sum(y[side].var() * side.sum() for side in (part, ~part))
    ways = [set(s) for k in range(1, 5) for s in itertools.combinations(range(5), k)]
    best = min(ways, key=lambda s: error(np.isin(only[:, 0], list(s))))
    assert high in (best, set(range(5)) - best)


def test_rows_without_weight_are_scored_but_not_learnt():
    x, y = made_up_rows()
    binned, held = boosting.bin_columns(x, 2, 32), np.arange(len(y)) % 5 == 0
    fit = lambda labels: boosting.boosted_scores(binned, 32, 2, labels, np.where(held, 0.0, 1.0),
                                                 10, 0.1, 3, 0.7, 0.8, 0.0, 2, 4)
    assert np.array_equal(fit(y), fit(np.where(held, 1 - y, y)))
    assert boosting.average_precision(y[held], fit(y)[held]) > 0.6


def test_average_precision_equals_the_metric_job(spark):
    rng = np.random.default_rng(1)
    y, s = rng.integers(0, 2, 300), np.round(rng.random(300), 1)
    table = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double")
    assert boosting.average_precision(y, s) == pytest.approx(metrics.average_precision(table).first()[0])
    assert boosting.average_precision(np.zeros(3), np.ones(3)) == 0


def test_search_scores_every_held_out_row(spark):
    """Models fitted on a sample are judged by all rows of their fold."""
    x, y = made_up_rows()
    fold, cuts = np.arange(len(y)) % 2, boosting.column_cuts(x, 2, 32)
    binned, few, models, want = boosting.apply_cuts(x, cuts), np.arange(len(y)) < 200, {0: [], 1: []}, []
    for no, held in itertools.product((1, 2), (0, 1)):
        trees = []
        sums = boosting.boosted_scores(binned, 32, 2, y, np.where(few & (fold != held), 1.0, 0.0),
                                       5 * no, 0.1, 3, 0.7, 0.8, 0.0, 2, 4, trees)
        assert np.allclose(boosting.model_scores(binned, 2, 0.1, trees), sums)
        models[held].append((no, 0.1, trees))
        want.append((no, boosting.average_precision(y[fold == held], sums[fold == held])))
    rows = spark.createDataFrame([(r.tolist(), float(c), int(f)) for r, c, f in zip(x, y, fold)],
                                 "x array<double>, _label double, fold int")
    got = model.held_out_precision(rows, cuts, models)
    assert np.allclose(sorted(got), sorted(want))


def test_search_on_more_rows_than_it_fits(spark):
    x, y = made_up_rows()
    cfg = dataclasses.replace(DEFAULT_CONFIG, n_search=2, search_rows=300,
                              search_space={**DEFAULT_CONFIG.search_space, "n_trees": (3, 4)})
    names = features.numeric_feature_columns(cfg)
    train = spark.createDataFrame(
        [(str(n), str(n), int(c), "ab"[n % 2], *(float(r[j % 3]) for j in range(len(names))))
         for n, (r, c) in enumerate(zip(x, y))],
        "note_id string, patient_id string, target int, cancer_type string, " + ", ".join(f"{c} double" for c in names))
    folds = train.selectExpr("patient_id", "cast(patient_id AS int) % 3 AS fold")
    found = model.random_search(train, folds, cfg).collect()
    assert len(found) == 2 and all(0.5 < r["mean_ap"] <= 1 for r in found)


def test_joint_histograms_and_sibling_differences_are_exact():
    """The root's and the smaller children's tables give every node's sums, few passes over the rows."""
    x, y = made_up_rows(5000)
    flags = np.random.default_rng(5).integers(0, 2, (len(y), 17))
    binned = boosting.bin_columns(np.column_stack([x[:, :2], flags, x[:, 2]]), 19, 32)
    tables = boosting._Histograms(binned, 32)
    assert len(tables.groups) <= 4
    at, value = np.arange(len(y)) % 3, np.random.default_rng(6).random(len(y))
    got = tables.sums([value], 3, np.arange(len(y)), at)[0]
    for node, column in itertools.product(range(3), range(20)):
        own = at == node
        assert np.allclose(got[node, column], np.bincount(binned[own, column], value[own], 32))
