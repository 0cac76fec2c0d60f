"""Loaders: validate and type the three raw exports.

Each loader is a narrow projection + filter over its raw table, so Catalyst
pushes the column selection into the scan. The validity rules of each table are
declared once, as ordered (rule, column) pairs, and shared by the loader and by
the data-quality report (:func:`rejected_row_counts`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aewatch.functions.columns import (
    nan_to_null, non_empty, parse_number, parse_timestamp, parse_whole_number,
    risk_proxy, split_regimen,
)
from aewatch.session import ensure_utc
from aewatch.sources.tables import (
    EVENTS_TABLE, NOTES_TABLE, PATIENTS_TABLE, require_columns,
)

PATIENT_COLUMNS = ("patient_id", "age", "cancer_type")
NOTE_COLUMNS = ("note_id", "patient_id", "timestamp", "note_text")
EVENT_COLUMNS = ("patient_id", "ae_timestamp", "ae_grade")

PATIENTS_SCHEMA = ("patient_id string, age double, cancer_type string, "
                   "treatment_regimen array<string>, baseline_risk_score double")
NOTES_SCHEMA = ("note_id string, patient_id string, timestamp timestamp, "
                "note_text string, entered_at timestamp")
EVENTS_SCHEMA = "patient_id string, ae_timestamp timestamp, ae_grade int, recorded_at timestamp"


def _as_timestamp(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    if dtype.startswith("timestamp"):
        return F.col(name).cast("timestamp")
    return parse_timestamp(F.col(name))


def _optional(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def patient_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """Ordered validity rules of patient_baseline: (rule name, passes)."""
    return [("age", parse_number(F.col("age")).isNotNull())]


def note_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """Ordered validity rules of clinical_notes."""
    return [
        ("patient_id", non_empty(F.col("patient_id"))),
        ("note_text", non_empty(F.col("note_text"))),
        ("timestamp", _as_timestamp(df, "timestamp").isNotNull()),
    ]


def event_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """Ordered validity rules of recorded_ae_events."""
    return [
        ("patient_id", non_empty(F.col("patient_id"))),
        ("ae_timestamp", _as_timestamp(df, "ae_timestamp").isNotNull()),
        ("ae_grade", parse_whole_number(F.col("ae_grade")).isNotNull()),
    ]


def _all_pass(rules: list[tuple[str, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [ok for _, ok in rules])


def check_unique_patients(patients_raw: DataFrame) -> None:
    """Refuse a patient_id that occurs twice (one aggregation job)."""
    dup = (patients_raw.groupBy("patient_id").count().where(F.col("count") > 1)
           .select("patient_id").limit(1).collect())
    if dup:
        raise ValueError(f"patient_baseline repeats patient_id {dup[0][0]!r}")


def load_patients(raw: DataFrame, check_unique: bool = True) -> DataFrame:
    """patient_baseline -> patients (one row per patient whose age parses)."""
    require_columns(raw, PATIENT_COLUMNS, PATIENTS_TABLE)
    if check_unique:
        check_unique_patients(raw)
    age = parse_number(F.col("age"))
    regimen = (split_regimen(F.col("treatment_regimen")) if "treatment_regimen" in raw.columns
               else F.array().cast("array<string>"))
    score = (nan_to_null(F.col("baseline_risk_score")) if "baseline_risk_score" in raw.columns
             else risk_proxy(age))
    return (raw.where(_all_pass(patient_rules(raw)))
            .select(F.col("patient_id").cast("string").alias("patient_id"),
                    age.alias("age"),
                    F.col("cancer_type").cast("string").alias("cancer_type"),
                    regimen.alias("treatment_regimen"),
                    score.cast("double").alias("baseline_risk_score")))


def load_notes(raw: DataFrame) -> DataFrame:
    """clinical_notes -> notes: drop rows without patient, text or a valid time."""
    require_columns(raw, NOTE_COLUMNS, NOTES_TABLE)
    ensure_utc(raw.sparkSession)
    return (raw.where(_all_pass(note_rules(raw)))
            .select(F.col("note_id").cast("string").alias("note_id"),
                    F.col("patient_id").cast("string").alias("patient_id"),
                    _as_timestamp(raw, "timestamp").alias("timestamp"),
                    F.col("note_text").cast("string").alias("note_text"),
                    _optional(raw, "entered_at", "timestamp").alias("entered_at")))


def load_ae_events(raw: DataFrame) -> DataFrame:
    """recorded_ae_events -> events: drop rows without patient, valid time or whole grade."""
    require_columns(raw, EVENT_COLUMNS, EVENTS_TABLE)
    ensure_utc(raw.sparkSession)
    return (raw.where(_all_pass(event_rules(raw)))
            .select(F.col("patient_id").cast("string").alias("patient_id"),
                    _as_timestamp(raw, "ae_timestamp").alias("ae_timestamp"),
                    parse_whole_number(F.col("ae_grade")).alias("ae_grade"),
                    _optional(raw, "recorded_at", "timestamp").alias("recorded_at")))


def first_failed(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row fails, null if it passes all."""
    expr = None
    for name, ok in rules:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr


def rejected_row_counts(patients_raw: DataFrame, notes_raw: DataFrame,
                        events_raw: DataFrame) -> DataFrame:
    """Rows each loader drops, by table and first failed rule (rules with >= 1 row)."""
    require_columns(patients_raw, PATIENT_COLUMNS, PATIENTS_TABLE)
    require_columns(notes_raw, NOTE_COLUMNS, NOTES_TABLE)
    require_columns(events_raw, EVENT_COLUMNS, EVENTS_TABLE)
    ensure_utc(notes_raw.sparkSession)
    parts = []
    for table, raw, rules in (
        (PATIENTS_TABLE, patients_raw, patient_rules(patients_raw)),
        (NOTES_TABLE, notes_raw, note_rules(notes_raw)),
        (EVENTS_TABLE, events_raw, event_rules(events_raw)),
    ):
        parts.append(raw.select(F.lit(table).alias("source_table"),
                                first_failed(rules).alias("rule")))
    failed = reduce(DataFrame.unionByName, parts).where(F.col("rule").isNotNull())
    return (failed.groupBy("source_table", "rule")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


# Reference statements of the three loaders and the rejection report, in
# DuckDB SQL over the raw tables. Tests compare the jobs with them.
_TIME_OF = """CASE
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_strptime({c}, '%Y-%m-%d')
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S')
END"""
_NUMBER_OF = "CASE WHEN isfinite(try_cast(trim({c}, ' ') AS DOUBLE)) THEN try_cast(trim({c}, ' ') AS DOUBLE) END"
_WHOLE_OF = ("CASE WHEN isfinite(try_cast(trim({c}, ' ') AS DOUBLE)) AND try_cast(trim({c}, ' ') AS DOUBLE)"
             " = floor(try_cast(trim({c}, ' ') AS DOUBLE)) THEN try_cast(try_cast(trim({c}, ' ') AS DOUBLE) AS INTEGER) END")

PATIENTS_SQL = f"""
SELECT patient_id,
       {_NUMBER_OF.format(c='age')} AS age,
       cancer_type,
       CASE WHEN treatment_regimen IS NULL OR treatment_regimen = '' THEN []::VARCHAR[]
            ELSE string_split(treatment_regimen, ';') END AS treatment_regimen,
       CASE WHEN isnan(baseline_risk_score) THEN NULL ELSE baseline_risk_score END
           AS baseline_risk_score
FROM patient_baseline
WHERE {_NUMBER_OF.format(c='age')} IS NOT NULL
"""

NOTES_SQL = f"""
SELECT note_id, patient_id, {_TIME_OF.format(c='timestamp')} AS timestamp, note_text,
       timezone('UTC', entered_at) AS entered_at
FROM clinical_notes
WHERE patient_id IS NOT NULL AND patient_id <> '' AND note_text IS NOT NULL AND note_text <> ''
  AND {_TIME_OF.format(c='timestamp')} IS NOT NULL
"""

EVENTS_SQL = f"""
SELECT patient_id, {_TIME_OF.format(c='ae_timestamp')} AS ae_timestamp,
       {_WHOLE_OF.format(c='ae_grade')} AS ae_grade, timezone('UTC', recorded_at) AS recorded_at
FROM recorded_ae_events
WHERE patient_id IS NOT NULL AND patient_id <> ''
  AND {_TIME_OF.format(c='ae_timestamp')} IS NOT NULL
  AND {_WHOLE_OF.format(c='ae_grade')} IS NOT NULL
"""

REJECTED_ROWS_SQL = f"""
WITH failed AS (
    SELECT 'patient_baseline' AS source_table,
           CASE WHEN {_NUMBER_OF.format(c='age')} IS NULL THEN 'age' END AS rule
    FROM patient_baseline
    UNION ALL
    SELECT 'clinical_notes',
           CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id'
                WHEN note_text IS NULL OR note_text = '' THEN 'note_text'
                WHEN {_TIME_OF.format(c='timestamp')} IS NULL THEN 'timestamp' END
    FROM clinical_notes
    UNION ALL
    SELECT 'recorded_ae_events',
           CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id'
                WHEN {_TIME_OF.format(c='ae_timestamp')} IS NULL THEN 'ae_timestamp'
                WHEN {_WHOLE_OF.format(c='ae_grade')} IS NULL THEN 'ae_grade' END
    FROM recorded_ae_events
)
SELECT source_table, rule, count(*) AS n_rows FROM failed WHERE rule IS NOT NULL
GROUP BY source_table, rule
"""
