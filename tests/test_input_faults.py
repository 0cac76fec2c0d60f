"""Odd values in exports: letters that change length, number texts, missing marks, busy weeks.

All notes and values are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import sys

from pyspark.sql import functions as F

from aewatch.config import DAY_US, DEFAULT_CONFIG
from aewatch.functions.columns import parse_number, parse_timestamp, parse_whole_number
from aewatch.operators import text
from aewatch.operators.asof import plan_slice_width
from aewatch.plans import jobs
from aewatch.sources.tables import read_named
from conftest import data_dir

NOTES = "note_id string, patient_id string, timestamp timestamp, note_text string"


def _notes(spark, *texts):
    return spark.createDataFrame([(str(n), "p", None, t) for n, t in enumerate(texts)], NOTES)


def test_dotted_capital_i_keeps_spans_in_place(spark):
    notes = _notes(spark, "Seen in İzmir. Severe skin rash on Cisplatin today, not İtching İ")
    found = {(r.entity_type, r.entity_text_original) for r in text.extract_mentions(notes).collect()}
    assert ("AE", "skin rash") in found and ("DRUG", "Cisplatin") in found


def test_every_letter_gives_as_many_pieces_as_tokens(spark):
    letters = [chr(c) for c in range(0x80, sys.maxunicode) if chr(c).isalpha() and not 0x3400 < c < 0x9FFF
               and not 0xAC00 < c < 0xD7A3 and c < 0x20000]
    runs = ["".join(f"a{c}b {c} " for c in letters[n:n + 500]) for n in range(0, len(letters), 500)]
    rows = text.annotate(_notes(spark, *runs)).select(F.size("tokens") == F.size("pieces")).collect()
    assert all(r[0] for r in rows)


def test_numbers_are_plain_decimals(spark):
    texts = ["57", " 57.5 ", "5.7e1", ".5", "57d", "57f", "3D", "\t57", "0x10", "1_0", "NaN", "Infinity", "1e999", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_number(F.col("t")), parse_whole_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [57.0, 57.5, 57.0, 0.5] + [None] * 10
    assert [r[1] for r in rows][:4] == [57, None, 57, None]


def test_values_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("57\n", "2024-01-01\n")], "n string, t string").select(
        parse_number(F.col("n")), parse_timestamp(F.col("t"))).first()
    assert tuple(row) == (None, None)


def test_loading_notes_writes_them(spark):
    notes = jobs.run_load_notes(spark, data_dir("sf0.001"))
    assert all("/tables/notes_" in f for f in notes.inputFiles()) and notes.count() > 0


def test_tracked_concept_is_a_parameter(spark):
    cfg = dataclasses.replace(DEFAULT_CONFIG, tracked_concept="Fatigue")
    table = jobs.run_concept_count(spark, data_dir("sf0.001"), cfg)
    assert table.columns[-1] != jobs.run_concept_count(spark, data_dir("sf0.001")).columns[-1]
    assert table.count() > 0


def test_window_jobs_equal_the_feature_matrix(spark):
    matrix = jobs.run_feature_matrix(spark, data_dir("sf0.001"))
    for job in (jobs.run_lookback_aggregates, jobs.run_days_since_last_ae, jobs.run_high_grade_count):
        got = job(spark, data_dir("sf0.001"))
        want = matrix.select(*got.columns)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_busy_week_is_cut_finely(spark):
    week = [("hot", n * 7 * DAY_US // 1000) for n in range(1000)]
    rows = spark.createDataFrame(week + [("hot", 1000 * DAY_US), ("cold", 5)], "k string, us long")
    width = plan_slice_width([rows], ["k"], 28 * DAY_US, 100)
    most = rows.groupBy("k", F.floor(F.col("us") / width)).count().agg(F.max("count")).first()[0]
    assert most <= 100 and width < DAY_US
    assert plan_slice_width([rows.limit(0)], ["k"], 28 * DAY_US, 100) == 28 * DAY_US


def test_missing_marks_in_csv(spark, tmp_path):
    (tmp_path / "clinical_notes.csv").write_text(
        'patient_id,note_text\nNA,"NA"\n007," NA"\nNone,"a ""b"", c\nd"\n')
    rows = read_named(spark, f"file://{tmp_path}", "clinical_notes").collect()
    assert [tuple(r) for r in rows] == [(None, None), ("007", " NA"), (None, 'a "b", c\nd')]


def test_labels_of_other_entity_models(spark):
    notes = _notes(spark, "no severe rash on Cisplatin . mild rash")
    spans = spark.createDataFrame([("0", 2, 3, "SYMPTOM"), ("0", 4, 5, "CHEMICAL"), ("0", 7, 8, "ADVERSE_EVENT")],
                                  "note_id string, start int, end int, label string")
    found = text.mentions_from_spans(notes, spans).collect()
    assert sorted((r.entity_type, r.entity_text_original, r.severity_grade) for r in found) == [
        ("AE", "rash", 1), ("DRUG", "Cisplatin", None)]


def test_thousands_of_phrases_change_nothing(spark):
    more = {f"zq{n} flarp{n}": "Other" for n in range(2000)}
    cfg = dataclasses.replace(DEFAULT_CONFIG, ae_synonyms={**DEFAULT_CONFIG.ae_synonyms, **more})
    notes = _notes(spark, "severe nausea on Cisplatin", "zq7 flarp7 today")
    found = {(r.note_id, r.entity_text) for r in text.extract_mentions(notes, cfg).collect()}
    assert {("1", "Other"), ("0", "cisplatin")} <= found and len(found) == 3


def test_model_agreement(spark):
    notes = _notes(spark, "severe nausea on Cisplatin", "no nausea . mild rash", "mild rash").union(
        _notes(spark, "severe nausea on Cisplatin"))
    schema = "note_id string, start int, end int, label string"
    reviewed = spark.createDataFrame([("0", 1, 2, "AE"), ("0", 3, 4, "DRUG"), ("1", 1, 2, "AE"), ("1", 4, 5, "AE")], schema)
    model = spark.createDataFrame([("0", 1, 2, "SYMPTOM"), ("0", 3, 4, "SYMPTOM"), ("0", 0, 1, "PLACE"),
                                   ("1", 1, 2, "SYMPTOM"), ("2", 1, 2, "SYMPTOM")], schema)
    got = {(r.entity_class, r.concept): tuple(r)[2:] for r in text.model_agreement(notes, reviewed, model).collect()}
    rash = DEFAULT_CONFIG.ae_synonyms.get("rash", "rash")
    assert got == {("AE", DEFAULT_CONFIG.ae_synonyms["nausea"]): (2, 2, 2, 1.0, 1.0), ("AE", "cisplatin"): (0, 2, 0, 0.0, 0.0),
                   ("DRUG", "cisplatin"): (2, 0, 0, 0.0, 0.0), ("AE", rash): (1, 1, 0, 0.0, 0.0)}
