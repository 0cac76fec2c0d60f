"""Report tables on small mentions that are made up for the tests, against plain loops."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG
from aewatch.operators import metrics, reports, text

CFG = dataclasses.replace(DEFAULT_CONFIG, top_ae=3, top_drugs=2, top_ae_matrix=2)
DAY = lambda n: dt.datetime(2024, 5, n, 8)
# (note, patient, day, type, concept, as written, grade); n2 was exported twice, and the only
# concept of "zeta" lies outside the top concepts.
ROWS = [
    ("n1", "p1", 1, "AE", "Nausea", "Nausea", 3), ("n1", "p1", 1, "AE", "Nausea", "queasy", None),
    ("n1", "p1", 1, "DRUG", "alpha", "Alpha", None), ("n1", "p1", 1, "AE", "Rash", "Rash", 2),
    ("n2", "p1", 4, "AE", "Rash", "rash", 4), ("n2", "p1", 4, "DRUG", "beta", "beta", None),
    ("n2", "p1", 4, "AE", "Rash", "rash", 4), ("n2", "p1", 4, "DRUG", "beta", "beta", None),
    ("n3", "p2", 4, "AE", "Anemia", "Anemia", 3), ("n3", "p2", 4, "DRUG", "alpha", "alpha", None),
    ("n4", "p3", 2, "AE", "Cough", "cough", 1), ("n4", "p3", 2, "DRUG", "zeta", "zeta", None),
    ("n5", "p2", 1, "AE", "Anemia", "anemia", 3), ("n6", "p4", 1, "DRUG", "beta", "beta", None),
]


@pytest.fixture(scope="module")
def mentions(spark):
    return spark.createDataFrame(
        [(n, p, DAY(d), k, c, o, g, None if g is None else "term") for n, p, d, k, c, o, g in ROWS],
        text.MENTIONS_SCHEMA).persist()


def rows_of(table):
    return Counter(map(tuple, table.collect()))


def top(kind, k):
    counts = Counter(r[4] for r in ROWS if r[3] == kind)
    return sorted(counts, key=lambda c: (-counts[c], c))[:k]


def pairs():
    notes = defaultdict(set)
    for n, _, _, kind, concept, _, _ in ROWS:
        notes[n].add((kind, concept))
    return {(n, d, a) for n, own in notes.items() for k, d in own if k == "DRUG" for j, a in own if j == "AE"}


def test_frequency_and_severity(mentions):
    counts = Counter(r[4] for r in ROWS if r[3] == "AE")
    assert [tuple(r) for r in reports.ae_frequency(mentions, CFG).orderBy("rank").collect()] == [
        (c, counts[c], n + 1) for n, c in enumerate(top("AE", 3))]
    grades = Counter(r[6] for r in ROWS if r[6])
    assert rows_of(reports.severity_distribution(mentions)) == Counter(grades.items())


def test_concepts_pairs_and_matrix(mentions):
    assert rows_of(reports.note_concepts(mentions)) == Counter({(r[0], r[3], r[4]) for r in ROWS})
    assert rows_of(reports.drug_ae_pairs(mentions).select("note_id", "drug", "ae")) == Counter(pairs())
    drugs, aes = top("DRUG", 2), top("AE", 2)
    counted = Counter((d, a) for _, d, a in pairs())
    within = {k: n for k, n in counted.items() if k[0] in drugs and k[1] in aes}
    assert rows_of(reports.top_pairs(mentions, CFG)) == Counter((*k, n) for k, n in within.items())
    grid = {(d, a, counted[d, a]) for d in drugs for a in aes if any(p[1] == d for p in pairs())
            and any(p[2] == a for p in pairs())}
    assert rows_of(reports.drug_ae_matrix(mentions, CFG)) == Counter(grid)
    assert reports.drug_ae_matrix(mentions.where("entity_type = 'AE'"), CFG).count() == 0


def test_graded_mentions_and_timeline(mentions):
    graded = [r for r in ROWS if r[3] == "AE" and r[6]]
    assert rows_of(text.graded_mentions(mentions).select("note_id", "severity_grade")) == Counter(
        (r[0], r[6]) for r in graded)
    assert rows_of(reports.graded_cohort(mentions)) == Counter((p,) for p in {r[1] for r in graded})
    days = defaultdict(set)
    for r in graded:
        days[r[1]].add(r[2])
    want = Counter((r[1], r[0], DAY(r[2]), r[4], r[6], sorted(days[r[1]]).index(r[2]) + 1) for r in graded)
    assert rows_of(reports.patient_timeline(mentions, None, CFG)) == want
    assert rows_of(reports.patient_timeline(mentions, ["p2"], CFG)) == Counter(
        {k: n for k, n in want.items() if k[0] == "p2"})


def test_flags_and_renamed(mentions):
    flags = text.mention_flags(mentions).select("note_id", "entity_text_original", "is_ae", "is_severe")
    assert rows_of(flags) == Counter((r[0], r[5], int(r[3] == "AE"), int((r[6] or 0) >= 3)) for r in ROWS)
    renamed = text.renamed_mentions(mentions).select("note_id", "entity_text_original")
    assert rows_of(renamed) == Counter((r[0], r[5]) for r in ROWS if r[4] != r[5])


def test_normal_forms(spark):
    notes = spark.createDataFrame([("1", "p", None, "NAUSEA and Nausea, no nausea. On CISPLATIN")],
                                  "note_id string, patient_id string, timestamp timestamp, note_text string")
    got = rows_of(text.normalize_terms(text.annotate(notes)))
    assert got == Counter({("AE", "nausea", DEFAULT_CONFIG.ae_synonyms["nausea"]): 1,
                           ("DRUG", "cisplatin", "cisplatin"): 1})


def test_signals(spark, mentions):
    notes = spark.createDataFrame([(r[0],) for r in ROWS] + [("n7",), ("n8",), ("n8",)], "note_id string")
    got = {(r.drug, r.ae): r for r in reports.drug_ae_signals(notes, mentions).collect()}
    own = defaultdict(set)
    for r in ROWS:
        own[r[4]].add(r[0])
    assert set(got) == {(d, a) for _, d, a in pairs()}
    for (d, a), r in got.items():
        both, drug, ae = len(own[d] & own[a]), len(own[d] - own[a]), len(own[a] - own[d])
        cells = (both, drug, ae, 8 - both - drug - ae)
        assert (r.n_both, r.n_drug_only, r.n_ae_only, r.n_neither) == cells
        if min(cells) == 0:
            assert r.ror is r.ror_low is r.ror_high is None
        else:
            ratio, s = cells[0] * cells[3] / cells[1] / cells[2], math.sqrt(sum(1 / c for c in cells))
            assert (r.ror, r.ror_low, r.ror_high) == pytest.approx(
                (ratio, ratio * math.exp(-1.96 * s), ratio * math.exp(1.96 * s)))


def test_regimen_event_rates(spark):
    patients = spark.createDataFrame([("a", ["Cisplatin", "Cisplatin", "Letrozole"]), ("b", ["Cisplatin", " Letrozole"]),
                                      ("c", [])], "patient_id string, treatment_regimen array<string>")
    events = spark.createDataFrame([("a", 3), ("a", 5), ("b", 2), ("x", 4)], "patient_id string, ae_grade int")
    got = {r.drug: tuple(r)[1:] for r in reports.regimen_event_rates(patients, events).collect()}
    assert set(got) == set(DEFAULT_CONFIG.drugs)
    assert (got["Cisplatin"], got["Letrozole"], got["Paclitaxel"]) == ((2, 1, 0.5), (1, 1, 1.0), (0, 0, None))


def test_sample_and_overview(spark):
    rows = spark.range(80).select(F.col("id").cast("string").alias("note_id"))
    a, b = (rows_of(reports.sample_notes(t)) for t in (rows, rows.repartition(7)))
    assert a == b and sum(a.values()) == 20 and a != rows_of(reports.sample_notes(rows, seed=1))
    assert reports.sample_notes(rows.limit(50)).count() == 50
    assert rows_of(reports.table_overview({"x": rows, "y": rows.limit(0)})) == Counter([("x", 80), ("y", 0)])


def test_classification_report(spark):
    scored = [(0, 0.1), (0, 0.7), (1, 0.5), (1, 0.9), (1, 0.9), (0, 0.2)]
    got = {r.row_label: tuple(r)[1:] for r in metrics.classification_report(
        spark.createDataFrame(scored, "y int, s double")).collect()}
    two = 2 / 3
    assert got["0"] == pytest.approx((two, two, two, 3)) and got["1"] == pytest.approx((two, two, two, 3))
    assert got["accuracy"] == (None, None, pytest.approx(4 / 6), 6)
    assert got["macro avg"] == pytest.approx((two, two, two, 6))
    never = {r.row_label: tuple(r)[1:] for r in metrics.classification_report(
        spark.createDataFrame([(1, 0.1), (0, 0.1)], "y int, s double")).collect()}
    assert never["1"] == (0, 0, 0, 1)


def test_collinear_roc_points_are_left_out(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5), (1, 0.4)], "y int, s double")
    points = [(r.fpr, r.tpr) for r in metrics.roc_curve(scored).orderBy("point_no").collect()]
    assert points == [(0, 0), (0, 0.25), (0, 0.75), (1, 0.75), (1, 1)]
