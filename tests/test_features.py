"""Point-in-time features: golden rows and a brute-force check on real tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from aewatch.config import DEFAULT_CONFIG
from aewatch.operators import features as feat
from aewatch.operators import labels
from aewatch.plans.inputs import Tables
from conftest import data_dir

D0 = dt.datetime(2024, 1, 1)
MENTION_SCHEMA = ("note_id string, patient_id string, timestamp timestamp, entity_type string, "
                  "entity_text string, entity_text_original string, severity_grade int, "
                  "severity_term string")
LABELLED_SCHEMA = ("note_id string, patient_id string, timestamp timestamp, note_text string, "
                   "severe_ae_in_period int")
PATIENT_SCHEMA = ("patient_id string, age double, cancer_type string, "
                  "treatment_regimen array<string>, baseline_risk_score double")


def _golden(spark):
    # A made-up patient with notes at midnight on days 0, 14, 90 and 91.
    days = [0, 14, 90, 91]
    labelled = spark.createDataFrame(
        [(f"n{d}", "p1", D0 + dt.timedelta(days=d), "x", 0) for d in days], LABELLED_SCHEMA)
    mentions = spark.createDataFrame([
        ("n0", "p1", D0, "AE", "Rash", "rash", 4, "grade 4"),
        ("n14", "p1", D0 + dt.timedelta(days=14), "AE", "Fatigue", "fatigue", 1, "mild"),
        ("n90", "p1", D0 + dt.timedelta(days=90), "AE", "Nausea/Vomiting", "nausea", 2, "g2"),
    ], MENTION_SCHEMA)
    patients = spark.createDataFrame([("p1", 60.0, None, ["Cisplatin", " Paclitaxel", ""], None)],
                                     PATIENT_SCHEMA)
    return labelled, mentions, patients


COLS = ["n_ae_mentions_lw", "n_severe_ae_lw", "max_severity_lw", "n_ae_mentions_rw",
        "n_severe_ae_rw", "max_severity_rw", "severity_increased_recently",
        "count_grade4plus_ae_lw", "days_since_last_note", "days_since_last_ae"]


@pytest.mark.parametrize("compat,expected", [
    (False, {"n0": [0, 0, 0, 0, 0, 0, 0, 0, -1, -1], "n14": [1, 1, 4, 1, 1, 4, 1, 1, 14, 14],
             "n90": [2, 1, 4, 0, 0, 0, 0, 1, 76, 76], "n91": [2, 0, 2, 1, 0, 2, 1, 0, 1, 1]}),
    (True, {"n0": [0, 0, 0, 0, 0, 0, 0, 0, -1, -1], "n14": [1, 1, 4, 1, 1, 4, 1, 1, 14, -1],
            "n90": [2, 1, 4, 0, 0, 0, 0, 0, 76, -1], "n91": [2, 0, 2, 1, 0, 2, 1, 0, 1, 1]}),
])
def test_golden_feature_rows(spark, compat, expected):
    labelled, mentions, patients = _golden(spark)
    out = feat.feature_matrix(labelled, mentions, patients, DEFAULT_CONFIG, compat=compat)
    assert out.columns == feat.feature_columns()
    rows = {r["note_id"]: r for r in out.collect()}
    for note, want in expected.items():
        assert [rows[note][c] for c in COLS] == want, note
    r = rows["n0"]
    assert (r["n_drugs_regimen"], r["has_Cisplatin"], r["has_Paclitaxel"], r["cancer_type"],
            r["baseline_risk_score"]) == (3, 1, 0, "Unknown", 0.0)


def test_label_window_edges(spark):
    t = D0 + dt.timedelta(hours=6)
    us = dt.timedelta(microseconds=1)
    cases = [(t, 3, 0), (t + us, 3, 1), (t + dt.timedelta(days=30), 3, 1),
             (t + dt.timedelta(days=30) + us, 3, 0), (t + dt.timedelta(days=1), 2, 0)]
    for i, (when, grade, want) in enumerate(cases):
        notes = spark.createDataFrame([("n", "p", t, "x")], "note_id string, patient_id string, "
                                                             "timestamp timestamp, note_text string")
        events = spark.createDataFrame([("p", when, grade), ("q", t + dt.timedelta(days=1), 5)],
                                       "patient_id string, ae_timestamp timestamp, ae_grade int")
        got = labels.outcome_labels(notes, events).first()["severe_ae_in_period"]
        assert got == want, i


def _brute_force(lab: pd.DataFrame, men: pd.DataFrame) -> pd.DataFrame:
    """Per note row, the window columns by a direct scan of the patient's mentions."""
    day = pd.Timedelta(days=1)
    ae = men[men.entity_type == "AE"]
    by_patient = {k: g for k, g in ae.groupby("patient_id")}
    out = []
    for r in lab.itertuples(index=False):
        g = by_patient.get(r.patient_id)
        t = r.timestamp
        if g is None:
            g = ae.iloc[0:0]
        lw = g[(g.timestamp >= t - 90 * day) & (g.timestamp < t)]
        rw = g[(g.timestamp >= t - 14 * day) & (g.timestamp < t)]
        old = g[(g.timestamp >= t - 90 * day) & (g.timestamp < t - 14 * day)]
        before = g[g.timestamp < t]
        sev_before = before[before.severity_grade >= 3]

        def mx(f):
            v = f.severity_grade.max()
            return 0 if pd.isna(v) else int(v)

        def since(f):
            if f.empty:
                return -1
            return int((t - f.timestamp.max()) // day)

        n_rw = len(rw)
        out.append((r.note_id, r.patient_id, r.timestamp, len(lw), int((lw.severity_grade >= 3).sum()),
                    mx(lw), n_rw, int((rw.severity_grade >= 3).sum()), mx(rw),
                    round(float((rw.severity_grade >= 3).sum()) / n_rw, 9) if n_rw else 0.0,
                    since(before), since(sev_before), int(mx(rw) > mx(old)),
                    int((rw.entity_text == "Nausea/Vomiting").sum()),
                    int((lw.severity_grade >= 4).sum())))
    cols = ["note_id", "patient_id", "timestamp", "n_ae_mentions_lw", "n_severe_ae_lw",
            "max_severity_lw", "n_ae_mentions_rw", "n_severe_ae_rw", "max_severity_rw",
            "ratio_severe_ae_rw", "days_since_last_ae", "days_since_last_severe_ae",
            "severity_increased_recently", "count_NauseaVomiting_rw", "count_grade4plus_ae_lw"]
    return pd.DataFrame(out, columns=cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_features_match_brute_force(spark, folder):
    t = Tables(spark, data_dir(folder))
    lab = t.labelled.select("note_id", "patient_id", "timestamp").toPandas()
    men = t.mentions.select("patient_id", "timestamp", "entity_type", "entity_text",
                            "severity_grade").toPandas()
    want = _brute_force(lab, men)
    cols = [c for c in want.columns if c != "timestamp"]
    got = t.features.select(*cols).toPandas()
    got["ratio_severe_ae_rw"] = got["ratio_severe_ae_rw"].round(9)

    def key(df):
        return sorted(map(tuple, df[cols].astype(str).values.tolist()))

    assert len(got) == len(want)
    assert key(got) == key(want)


def test_no_leak_from_later_notes(spark):
    t = Tables(spark, data_dir("sf0.01"))
    full = t.features
    cut = t.labelled.agg({"timestamp": "max"}).first()[0] - dt.timedelta(days=200)
    from pyspark.sql import functions as F
    early_lab = t.labelled.where(F.col("timestamp") <= F.lit(cut))
    early_men = t.mentions.where(F.col("timestamp") <= F.lit(cut))
    part = feat.feature_matrix(early_lab, early_men, t.patients).drop("target")
    cols = [c for c in part.columns]
    a = full.where(F.col("note_id").isin([r[0] for r in part.select("note_id").collect()])) \
        .select(*cols).toPandas()
    b = part.toPandas()
    key = lambda df: sorted(map(tuple, df.astype(str).values.tolist()))
    assert key(a) == key(b)


def test_narrow_slices_change_nothing(spark):
    """Forcing many thin slices for the densest patient gives identical features."""
    import dataclasses
    from aewatch.config import DEFAULT_CONFIG as cfg
    t = Tables(spark, data_dir("sf0.01"))
    thin = dataclasses.replace(cfg, slice_target_rows=2)
    a = feat.feature_matrix(t.labelled, t.mentions, t.patients, cfg).toPandas()
    b = feat.feature_matrix(t.labelled, t.mentions, t.patients, thin).toPandas()
    key = lambda df: sorted(map(tuple, df.astype(str).values.tolist()))
    assert key(a) == key(b)
    labels_thin = labels.outcome_labels(t.note_times, t.events, thin).toPandas()
    assert key(labels_thin) == key(t.labelled.toPandas())


def test_label_lead_time_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = labels.label_lead_time(t.labelled, t.events).toPandas()
    lab_pd = t.labelled.where("severe_ae_in_period = 1").select(
        "note_id", "patient_id", "timestamp").toPandas()
    ev = t.events.where("ae_grade >= 3").toPandas()
    day = pd.Timedelta(days=1)
    want = []
    for r in lab_pd.itertuples(index=False):
        e = ev[(ev.patient_id == r.patient_id) & (ev.ae_timestamp > r.timestamp)]
        first = e.ae_timestamp.min()
        assert first <= r.timestamp + 30 * day
        want.append((r.note_id, str(first), int((first - r.timestamp) // day)))
    have = sorted((a, str(b), int(c)) for a, b, c in
                  got[["note_id", "first_severe_event_at", "days_to_event"]].values.tolist())
    assert have == sorted(want)


def test_note_history_counts_match_windows(spark):
    from pyspark.sql import functions as F
    t = Tables(spark, data_dir("odd"))
    pairs = feat.note_history(t.labelled, t.mentions).groupBy("note_id").agg(
        F.count(F.lit(1)).alias("n_lw"), F.count_if("in_recent").alias("n_rw"))
    want = t.features.groupBy("note_id").agg(F.sum("n_ae_mentions_lw").alias("n_lw"),
                                             F.sum("n_ae_mentions_rw").alias("n_rw"))
    got = {r[0]: (r[1], r[2]) for r in pairs.collect()}
    for r in want.collect():
        assert got.get(r[0], (0, 0)) == (r[1], r[2]), r[0]


def test_features_do_not_depend_on_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    a = t.features.toPandas()
    b = feat.feature_matrix(t.labelled.repartition(7, "note_id"), t.mentions.repartition(3),
                            t.patients.repartition(2)).toPandas()
    key = lambda df: sorted(map(tuple, df.astype(str).values.tolist()))
    assert key(a) == key(b)


def test_feature_drift_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    timed = feat.feature_matrix(t.labelled, t.mentions, t.patients, keep_timestamp=True)
    got = feat.feature_drift(timed).toPandas()
    pdf = timed.toPandas()
    pdf["month"] = pdf["timestamp"].dt.to_period("M").dt.to_timestamp().dt.date
    for name in ("age", "n_ae_mentions_lw", "days_since_last_note"):
        g = pdf.groupby("month")[name]
        want = {m: (len(v), float(v.mean()), float((v != 0).mean())) for m, v in g}
        rows = got[got.feature == name]
        assert len(rows) == len(want)
        for r in rows.itertuples(index=False):
            n, mean, share = want[r.month]
            assert r.n_rows == n
            assert abs(r.mean_value - mean) < 1e-9 and abs(r.share_nonzero - share) < 1e-12


def test_event_mention_concordance_brute_force(spark):
    t = Tables(spark, data_dir("odd"))
    got = {r["direction"]: (r["n_items"], r["n_confirmed"])
           for r in labels.event_mention_concordance(t.mentions, t.events, 7).collect()}
    men = t.mentions.where("entity_type = 'AE' AND severity_grade >= 3").select(
        "patient_id", "timestamp").toPandas()
    ev = t.events.where("ae_grade >= 3").select("patient_id", "ae_timestamp").toPandas()
    week = pd.Timedelta(days=7)

    def count(items, col, other, ocol):
        hit = 0
        for r in items.itertuples(index=False):
            o = other[other.patient_id == r.patient_id][ocol]
            when = getattr(r, col)
            hit += int(((o >= when - week) & (o <= when + week)).any())
        return len(items), hit

    assert got["mention_to_event"] == count(men, "timestamp", ev, "ae_timestamp")
    assert got["event_to_mention"] == count(ev, "ae_timestamp", men, "timestamp")


def test_compat_columns_brute_force(spark):
    t = Tables(spark, data_dir("odd"))
    lab = t.labelled.select("note_id", "patient_id", "timestamp").toPandas()
    men = t.mentions.select("patient_id", "timestamp", "entity_type", "severity_grade").toPandas()
    day = pd.Timedelta(days=1)
    want = []
    for r in lab.itertuples(index=False):
        g = men[men.patient_id == r.patient_id]
        ae = g[g.entity_type == "AE"]
        sev = ae[ae.severity_grade >= 3]

        def since(f):
            if f.empty or not (f.timestamp.max() < r.timestamp):
                return -1
            return int((r.timestamp - f.timestamp.max()) // day)

        rw_any = ((g.timestamp >= r.timestamp - 14 * day) & (g.timestamp < r.timestamp)).any()
        lw = ae[(ae.timestamp >= r.timestamp - 90 * day) & (ae.timestamp < r.timestamp)]
        high = int((lw.severity_grade >= 4).sum()) if rw_any else 0
        want.append((r.note_id, since(ae), since(sev), high))
    got = t.features_compat.select("note_id", "days_since_last_ae", "days_since_last_severe_ae",
                                   "count_grade4plus_ae_lw").collect()
    assert sorted(tuple(x) for x in got) == sorted(want)


def test_feature_matrix_has_no_nulls(spark):
    from functools import reduce

    from pyspark.sql import functions as F
    t = Tables(spark, data_dir("odd"))
    f = t.features
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in f.columns])
    assert f.where(any_null).count() == 0
    assert f.count() == t.labelled.count()
    assert f.where((F.col("ratio_severe_ae_rw") < 0) | (F.col("ratio_severe_ae_rw") > 1)
                   | (F.col("n_ae_mentions_rw") > F.col("n_ae_mentions_lw"))
                   | (F.col("max_severity_rw") > F.col("max_severity_lw"))).count() == 0
