"""Golden cases of the text extractor, on notes built here."""

from __future__ import annotations

import datetime as dt

import pytest

from aewatch.functions.text import tokenize
from aewatch.operators import text

T0 = dt.datetime(2024, 1, 1)

# Made-up note texts for the test:
# (note text, expected affirmed mentions as sorted (entity_text, grade) pairs)
GOLDEN = [
    ("Severe nausea", [("Nausea/Vomiting", 3)]),
    ("rash, grade 2", [("Rash", 2)]),
    ("rash a b c d mild", [("Rash", 1)]),
    ("rash a b c d e mild", [("Rash", None)]),
    ("mild a b rash", [("Rash", 1)]),
    ("mild a b c rash", [("Rash", None)]),
    ("mild to moderate fatigue", [("Fatigue", 1)]),
    ("fatigue moderate to severe", [("Fatigue", 2)]),
    ("severe nausea and mild rash", [("Nausea/Vomiting", 1), ("Rash", 1)]),
    ("life-threatening neutropenia", [("Neutropenia", 4)]),
    ("skin rash", [("Rash", None)]),
    ("G3 N/V", [("Nausea/Vomiting", 3)]),
    ("denies nausea but has fatigue", [("Fatigue", None)]),
    ("No rash. Diarrhea", [("Diarrhea", None)]),
    ("pneumonitis ruled out", []),
    ("no change in neuropathy", [("Neuropathy", None)]),
    ("no Cisplatin", [("cisplatin", None)]),
    ("car crash", []),
    ("low white count", [("Neutropenia", None)]),
    ("mildly tired, grade3 rash", [("Rash", None)]),
    # A following term within four tokens serves both spans (a no-break space
    # is a token of its own); the covered text keeps its inner white space, so
    # it falls outside the synonym map.
    ("Tingling\u00a0and  LOW   HGB g2", [("Neuropathy", 2), ("low   hgb", 2)]),
    ("Tingling and LOW HGB g2", [("Anemia", 2), ("Neuropathy", 2)]),
]


def _notes(spark, texts):
    rows = [(f"n{i:03d}", "p1", T0, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "note_id string, patient_id string, "
                                       "timestamp timestamp, note_text string")


def test_tokenizer_rules():
    assert tokenize("life-threatening N/V") == ["life", "-", "threatening", "n/v"]
    assert tokenize("n/vx") == ["n", "/", "vx"]
    assert tokenize("a b — c") == ["a", " ", "b", "—", "c"]


def test_golden_mentions(spark):
    texts = [t for t, _ in GOLDEN]
    got = {}
    for r in text.extract_mentions(_notes(spark, texts)).collect():
        got.setdefault(r["note_id"], []).append((r["entity_text"], r["severity_grade"]))
    for i, (t, want) in enumerate(GOLDEN):
        have = sorted(got.get(f"n{i:03d}", []), key=lambda x: (x[0], x[1] or 0))
        assert have == sorted(want, key=lambda x: (x[0], x[1] or 0)), t


def test_spark_tokens_match_python(spark):
    texts = ["Pt  denies\tN/V; Café — naïve x", "G3-rash.\nmild"]
    rows = text.note_tokens(_notes(spark, texts)).collect()
    for i, t in enumerate(texts):
        toks = [r["token"] for r in sorted(rows, key=lambda r: r["pos"]) if r["note_id"] == f"n{i:03d}"]
        assert toks == tokenize(t)


def test_original_text_and_terms(spark):
    notes = _notes(spark, ["Pt has SKIN Rash, Grade 3 and Paclitaxel"])
    rows = sorted(text.extract_mentions(notes).collect(), key=lambda r: r["entity_type"])
    assert [(r["entity_type"], r["entity_text"], r["entity_text_original"], r["severity_grade"],
             r["severity_term"]) for r in rows] == [
        ("AE", "Rash", "SKIN Rash", 3, "grade 3"),
        ("DRUG", "paclitaxel", "Paclitaxel", None, None)]


def test_negation_counts_and_audit(spark):
    annotated = text.annotate(_notes(spark, ["denies nausea but has fatigue", "no rash, mild"]))
    c = text.extraction_counts(annotated).first()
    assert (c["notes_processed"], c["affirmed_ae"], c["negated_ae"], c["drug_mentions"]) == (2, 1, 2, 0)
    audit = text.annotation_audit(annotated).collect()
    kinds = sorted((r["note_id"], r["kind"], r["covered"], r["negated"]) for r in audit)
    assert ("n001", "SEVERITY", "mild", None) in kinds
    assert ("n000", "AE", "nausea", True) in kinds


def test_empty_input_keeps_schema(spark):
    out = text.extract_mentions(_notes(spark, []))
    assert out.columns == list(text.MENTION_COLUMNS)
    assert out.count() == 0


def test_severity_spans_not_pruned(spark):
    rows = text.severity_spans(text.annotate(_notes(spark, ["grade 3 severe G4 mildly"]))).collect()
    assert sorted((r["start"], r["end"], r["term"], r["grade"]) for r in rows) == [
        (0, 2, "grade 3", 3), (2, 3, "severe", 3), (3, 4, "g4", 4)]


@pytest.mark.parametrize("repeat", [1, 3])
def test_repeated_note_rows_repeat_mentions(spark, repeat):
    out = text.extract_mentions(_notes(spark, ["severe rash"] * repeat))
    assert out.count() == repeat


def test_tokens_cover_the_whole_text(spark):
    """Joined in order, the tokens of every note give its lower-cased text minus
    space, tab, newline, carriage return and form feed."""
    from pyspark.sql import functions as F

    from aewatch.functions.text import TOKEN_PATTERN
    from aewatch.plans.inputs import Tables
    from conftest import data_dir
    notes = Tables(spark, data_dir("odd")).notes
    lowered = F.lower(F.col("note_text"))
    joined = F.array_join(F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0), "")
    stripped = F.regexp_replace(lowered, "[ \\t\\n\\r\\f]", "")
    assert notes.where(joined != stripped).count() == 0
