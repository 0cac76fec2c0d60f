"""Loaders, labels and baseline columns against DuckDB reference statements."""

from __future__ import annotations

import pytest

from aewatch.operators import features as feat
from aewatch.operators import reports, splits
from aewatch.operators.labels import LABEL_LEAD_TIME_SQL, OUTCOME_LABELS_SQL
from aewatch.plans import jobs
from aewatch.sources import loaders
from compare import assert_same_rows
from conftest import data_dir

CASES = [
    ("load_patients", jobs.run_load_patients, loaders.PATIENTS_SQL),
    ("load_notes", jobs.run_load_notes, loaders.NOTES_SQL),
    ("load_ae_events", jobs.run_load_ae_events, loaders.EVENTS_SQL),
    ("rejected_row_counts", jobs.run_rejected_row_counts, loaders.REJECTED_ROWS_SQL),
    ("risk_proxy", jobs.run_risk_proxy, feat.RISK_PROXY_SQL),
    ("regimen_features", jobs.run_regimen_features, feat.REGIMEN_FEATURES_SQL),
    ("outcome_labels", jobs.run_outcome_labels, OUTCOME_LABELS_SQL),
    ("label_lead_time", jobs.run_label_lead_time, LABEL_LEAD_TIME_SQL),
    ("baseline_join", jobs.run_baseline_join, feat.BASELINE_JOIN_SQL),
    ("days_since_last_note", jobs.run_days_since_last_note, feat.DAYS_SINCE_LAST_NOTE_SQL),
    ("baseline_only_features", jobs.run_baseline_only_features, feat.BASELINE_ONLY_FEATURES_SQL),
    ("class_balance", jobs.run_class_balance, reports.CLASS_BALANCE_SQL),
    ("trainable_check", jobs.run_trainable_check, splits.TRAINABLE_CHECK_SQL),
    ("class_weight", jobs.run_class_weight, splits.CLASS_WEIGHT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)
