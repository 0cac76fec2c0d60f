"""Reports on a trained model: worklist, risk map and confidence limits, with small search settings."""

from __future__ import annotations

import dataclasses
from collections import Counter

import numpy as np
import pytest

from aewatch.config import DEFAULT_CONFIG
from aewatch.operators import features as feat
from aewatch.operators import model
from aewatch.plans import jobs, training
from aewatch.plans.inputs import Tables
from conftest import data_dir

SMALL = dataclasses.replace(
    DEFAULT_CONFIG, n_search=2, search_space={**DEFAULT_CONFIG.search_space, "n_trees": (4, 6)})


@pytest.fixture(scope="module")
def trained(spark):
    tables = Tables(spark, data_dir("odd"), SMALL)
    return tables, training.load_or_train(tables.features_table, data_dir("odd"), SMALL)


def test_worklist_rows_keep_their_own_values(spark, trained):
    tables, run = trained
    found = jobs.run_review_worklist(spark, data_dir("odd"), SMALL).collect()
    flagged = [r for r in run.scored.collect() if r["predicted_class"] == 1]
    key = lambda r: (r["note_id"], r["patient_id"], r["target"], r["probability"])
    assert found and Counter(map(key, found)) == Counter(map(key, flagged))
    timed = feat.feature_matrix(tables.labelled, tables.mentions, tables.patients, SMALL, keep_timestamp=True)
    known = {(r["note_id"], r["patient_id"], r["timestamp"], r["max_severity_rw"]) for r in timed.collect()}
    recent = {}
    for h in feat.note_history(tables.labelled, tables.mentions, SMALL).where("in_recent").collect():
        recent.setdefault((h["patient_id"], h["note_timestamp"]), set()).add(h["entity_text"])
    for r in found:
        assert (r["note_id"], r["patient_id"], r["timestamp"], r["max_severity_rw"]) in known
        assert r["recent_events"] == sorted(recent.get((r["patient_id"], r["timestamp"]), ()))
        assert len(r["drivers"]) == len(set(r["drivers"])) > 0


def test_risks_keep_the_order_of_scores(spark, trained):
    _, run = trained
    rows = jobs.run_recalibrated_scores(spark, data_dir("odd"), SMALL).collect()
    assert Counter((r["note_id"], r["probability"]) for r in rows) == Counter(
        (r["note_id"], r["probability"]) for r in run.scored.collect())
    pairs = sorted({(r["probability"], r["calibrated_probability"]) for r in rows})
    assert len(pairs) == len({p for p, _ in pairs}) and all(0 <= c <= 1 for _, c in pairs)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    again = jobs.run_recalibrated_scores(spark, data_dir("odd"), SMALL).collect()
    assert Counter(rows) == Counter(again)


def _made_up(spark, patients):
    rng = np.random.default_rng(8)
    rows = [(f"p{p:04}", int(rng.random() < 0.3), round(float(rng.random()), 1)) for p in range(patients)
            for _ in range(int(rng.integers(1, 5)))]
    return rows, spark.createDataFrame(rows, "patient_id string, y int, s double")


def test_subgroups_equal_metrics_of_their_rows(spark, trained):
    _, run = trained
    got = {(r["grouping"], r["subgroup"]): r for r in jobs.run_subgroup_performance(spark, data_dir("odd"), SMALL).collect()}
    n_test = run.test.count()
    for grouping in ("cancer_type", "age"):
        assert sum(r["n_rows"] for (g, _), r in got.items() if g == grouping) == n_test
    for key, rows in ((("drug", "Cisplatin"), run.test.where("has_Cisplatin = 1")),
                      (("age", "unknown"), run.test.where("age < 0")), (("age", "60"), run.test.where("age >= 60 AND age < 70"))):
        scored = model.score(run.pipeline, rows)
        want = training.evaluation(scored).first()
        if not want["n_test"]:
            assert key not in got
            continue
        r = got[key]
        assert r["n_rows"] == want["n_test"] and r["n_positive"] == want["fn"] + want["tp"]
        assert r["flagged_share"] == pytest.approx((want["fp"] + want["tp"]) / want["n_test"])
        for name in ("roc_auc", "average_precision", "brier_score"):
            assert r[name] == (None if want[name] is None else pytest.approx(want[name])), (key, name)
