"""Loading the three exports from CSV files with dirty values (made up for the test)."""

from __future__ import annotations

import os

import pytest

from aewatch.operators import features as feat
from aewatch.sources import loaders
from aewatch.sources.tables import read_named

PATIENTS = '''patient_id,age,cancer_type,treatment_regimen,baseline_risk_score
007,61,Lung,"Cisplatin; Paclitaxel;",0.3
008,abc,Breast,,
009, 67,,Letrozole,NaN
'''

NOTES = '''note_id,patient_id,timestamp,note_text
n1,007,2024-01-02 10:00:00,"Line one
line two with ""quotes"" and severe nausea"
n2,007,junk,"mild rash"
n3,,2024-01-03,"no patient"
n4,009,2024-01-03T08:30:00,""
'''

EVENTS = '''patient_id,ae_timestamp,ae_grade
007,2024-01-05,3.0
007,2024-01-06,2.5
007,2024-01-07,NaN
 007,2024-01-08, 3
007,2024-02-30,4
'''


@pytest.fixture(scope="module")
def folder(scratch):
    path = os.path.join(scratch, "csv_export")
    os.makedirs(path, exist_ok=True)
    for name, body in (("patient_baseline", PATIENTS), ("clinical_notes", NOTES),
                       ("recorded_ae_events", EVENTS)):
        with open(os.path.join(path, f"{name}.csv"), "w") as fh:
            fh.write(body)
    return path


def test_csv_patients(spark, folder):
    rows = {r["patient_id"]: r for r in
            loaders.load_patients(read_named(spark, folder, "patient_baseline")).collect()}
    assert set(rows) == {"007", "009"}
    assert rows["007"]["treatment_regimen"] == ["Cisplatin", " Paclitaxel", ""]
    assert rows["009"]["age"] == 67.0 and rows["009"]["baseline_risk_score"] is None
    reg = {r["patient_id"]: r for r in feat.regimen_features(
        loaders.load_patients(read_named(spark, folder, "patient_baseline"))).collect()}
    assert (reg["007"]["n_drugs_regimen"], reg["007"]["has_Cisplatin"],
            reg["007"]["has_Paclitaxel"]) == (3, 1, 0)


def test_csv_notes_keep_quoted_multiline_text(spark, folder):
    rows = loaders.load_notes(read_named(spark, folder, "clinical_notes")).collect()
    assert [r["note_id"] for r in rows] == ["n1"]
    assert rows[0]["note_text"] == 'Line one\nline two with "quotes" and severe nausea'


def test_csv_events_grades(spark, folder):
    rows = loaders.load_ae_events(read_named(spark, folder, "recorded_ae_events")).collect()
    assert sorted((r["patient_id"], r["ae_grade"]) for r in rows) == [(" 007", 3), ("007", 3)]


def test_missing_column_is_refused(spark, folder):
    raw = read_named(spark, folder, "clinical_notes").drop("note_text")
    with pytest.raises(ValueError):
        loaders.load_notes(raw)


def test_repeated_patient_is_refused(spark, folder):
    raw = read_named(spark, folder, "patient_baseline")
    with pytest.raises(ValueError):
        loaders.load_patients(raw.unionByName(raw))
