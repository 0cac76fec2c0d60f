"""Incremental jobs on arrivals built here: restarts, late rows, equality with batch jobs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from aewatch.operators import episodes
from aewatch.operators import features as feat
from aewatch.operators import labels as lab
from aewatch.operators import text
from aewatch.sources import loaders
from aewatch.streaming import incremental

T0 = dt.datetime(2024, 3, 1, 9)


def _raw(spark):
    # Made-up notes and events; the late note and the late event arrive last.
    notes = [
        ("n1", "p1", "2024-03-01 09:00:00", "Severe nausea today.", T0),
        ("n2", "p1", "2024-03-10", "mild rash, no fever", T0 + dt.timedelta(days=9)),
        ("n3", "p2", "2024-03-05T12:00:00", "denies fatigue", T0 + dt.timedelta(days=5)),
        ("n4", "p1", "bad time", "grade 3 diarrhea", T0 + dt.timedelta(days=10)),
        ("n5", "p1", "2024-03-05 08:00:00", "G4 neutropenia on Cisplatin", T0 + dt.timedelta(days=40)),
        ("n1", "p1", "2024-03-01 09:00:00", "Severe nausea today.", T0 + dt.timedelta(days=41)),
    ]
    events = [
        ("p2", "2024-03-20", "3", T0 + dt.timedelta(days=20)),
        ("p1", "2024-03-12 00:00:00", "2", T0 + dt.timedelta(days=12)),
        ("p1", "2024-03-09 00:00:00", "4.0", T0 + dt.timedelta(days=60)),
    ]
    n = spark.createDataFrame(notes, incremental.NOTES_RAW_SCHEMA)
    e = spark.createDataFrame(events, incremental.EVENTS_RAW_SCHEMA)
    return n, e


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _count(df):
    return Counter(map(tuple, df.collect()))


def test_mentions_stream_resumes_exactly_once(spark, scratch):
    base = os.path.join(scratch, "mentions_stream")
    notes, _ = _raw(spark)
    rows = notes.orderBy("entered_at").collect()
    first, second = rows[:3], rows[3:]
    _land(spark.createDataFrame(first, notes.schema), f"{base}/landing", "a")
    q = incremental.start_mentions_stream(spark, f"{base}/landing", f"{base}/sink", f"{base}/ck")
    q.awaitTermination()
    q = incremental.start_mentions_stream(spark, f"{base}/landing", f"{base}/sink", f"{base}/ck")
    q.awaitTermination()
    _land(spark.createDataFrame(second, notes.schema), f"{base}/landing", "b")
    incremental.start_mentions_stream(spark, f"{base}/landing", f"{base}/sink",
                                      f"{base}/ck").awaitTermination()
    got = spark.read.parquet(f"{base}/sink").select(*text.MENTION_COLUMNS)
    want = text.extract_mentions(loaders.load_notes(notes))
    assert _count(got) == _count(want)


def test_label_and_feature_upserts_equal_batch(spark, scratch):
    notes, events = _raw(spark)
    patients = spark.createDataFrame([("p1", "60", "Lung", "Cisplatin", 0.2)],
                                     "patient_id string, age string, cancer_type string, "
                                     "treatment_regimen string, baseline_risk_score double")
    pdir = os.path.join(scratch, "patients_src")
    patients.write.parquet(pdir)
    n_rows, e_rows = notes.orderBy("entered_at").collect(), events.orderBy("recorded_at").collect()
    for name, start in (("labels", incremental.start_labels_upsert),
                        ("features", incremental.start_features_upsert)):
        base = os.path.join(scratch, f"upsert_{name}")
        for i, (ns, es) in enumerate(((n_rows[:2], e_rows[:1]), (n_rows[2:4], e_rows[1:2]),
                                      (n_rows[4:], e_rows[2:]))):
            _land(spark.createDataFrame(ns, notes.schema), f"{base}/notes", f"c{i}")
            _land(spark.createDataFrame(es, events.schema), f"{base}/events", f"c{i}")
            args = [spark, f"{base}/notes", f"{base}/events"]
            if name == "features":
                args.append(pdir)
            start(*args, f"{base}/table", f"{base}/state", f"{base}/ck", n_buckets=4).awaitTermination()
        loaded_notes, loaded_events = loaders.load_notes(notes), loaders.load_ae_events(events)
        labelled = lab.outcome_labels(loaded_notes, loaded_events)
        if name == "labels":
            want, cols = labelled, list(lab.LABEL_COLUMNS)
        else:
            want = feat.feature_matrix(labelled, text.extract_mentions(loaded_notes),
                                       loaders.load_patients(patients))
            cols = feat.feature_columns()
        got = incremental.read_stored(spark, f"{base}/table", cols)
        assert _count(got) == _count(want.select(*cols)), name


def test_a_late_note_leaves_other_patients_rows_alone(spark, scratch):
    """A mark put into the stored row of one patient survives a batch of another."""
    base = os.path.join(scratch, "upsert_untouched")
    notes, events = _raw(spark)
    rows = {r.note_id: r for r in notes.collect()}
    run = lambda: incremental.start_labels_upsert(spark, f"{base}/notes", f"{base}/events", f"{base}/table",
                                                  f"{base}/state", f"{base}/ck", n_buckets=1).awaitTermination()
    _land(spark.createDataFrame([rows["n2"], rows["n3"]], notes.schema), f"{base}/notes", "a")
    _land(events.limit(0), f"{base}/events", "a")
    run()
    stored = spark.createDataFrame(spark.read.parquet(f"{base}/table").collect(),
                                   spark.read.parquet(f"{base}/table").schema)
    stored.withColumn("note_text", F.when(F.col("patient_id") == "p2", "marked").otherwise(F.col("note_text"))
                      ).write.mode("overwrite").partitionBy(incremental.BUCKET).parquet(f"{base}/table")
    _land(spark.createDataFrame([rows["n5"]], notes.schema), f"{base}/notes", "b")
    run()
    got = {r.note_id: r.note_text for r in spark.read.parquet(f"{base}/table").collect()}
    assert got == {"n2": rows["n2"].note_text, "n3": "marked", "n5": rows["n5"].note_text}


def _episodes(mentions, gap):
    """Episodes of mention rows by a plain loop."""
    spans = {}
    for m in sorted((m for m in mentions if m["entity_type"] == "AE"), key=lambda m: m["timestamp"]):
        runs = spans.setdefault((m["patient_id"], m["entity_text"]), [])
        if not runs or m["timestamp"] - runs[-1][-1]["timestamp"] > gap:
            runs.append([])
        runs[-1].append(m)
    return Counter((*key, run[0]["timestamp"], run[-1]["timestamp"], len({m["note_id"] for m in run}),
                    max((m["severity_grade"] for m in run if m["severity_grade"]), default=None))
                   for key, runs in spans.items() for run in runs)


def test_late_notes_join_episodes(spark, scratch):
    """Made-up notes: exactly 14 days apart, one second more, and a late note between two episodes."""
    base = os.path.join(scratch, "episodes")
    at = lambda day, second=0: str(dt.datetime(2024, 3, 1, 9) + dt.timedelta(days=day, seconds=second))
    arrivals = [
        [("n1", "p1", at(0), "Severe nausea."), ("n2", "p1", at(14), "nausea"), ("n3", "p1", at(28, 1), "mild nausea, rash"),
         ("n4", "p2", at(3), "no fatigue")],
        [("n1", "p1", at(0), "Severe nausea."), ("n5", "p2", at(5), "rash"), ("n5", "p2", at(6), "rash")],
        [("n6", "p1", at(20), "nausea again, grade 4 nausea"), ("n7", "p1", "unknown", "nausea")],
    ]
    everything = []
    for i, rows in enumerate(arrivals):
        everything += [(*r, T0) for r in rows]
        _land(spark.createDataFrame(everything[-len(rows):], incremental.NOTES_RAW_SCHEMA), f"{base}/notes", f"c{i}")
        incremental.start_episodes_upsert(spark, f"{base}/notes", f"{base}/table", f"{base}/state", f"{base}/ck",
                                          n_buckets=2).awaitTermination()
        notes = loaders.load_notes(spark.createDataFrame(everything, incremental.NOTES_RAW_SCHEMA))
        want = _episodes(text.extract_mentions(notes).collect(), dt.timedelta(days=14))
        got = _count(incremental.read_stored(spark, f"{base}/table", list(episodes.EPISODE_COLUMNS)))
        assert got == want
    assert len([r for r in got if r[0] == "p1" and r[4] == 4]) == 1
