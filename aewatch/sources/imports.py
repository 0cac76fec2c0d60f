"""Import of the clinic's CSV exports: typed tables, and the rows that cannot be used.

Every rejected row is returned with the first rule it fails and the offending text, so
that the clinic can correct it. Rejected and imported rows add up to the export's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.sources import loaders
from aewatch.sources.tables import EVENTS_TABLE, NOTES_TABLE, PATIENTS_TABLE, read_table, require_columns
from aewatch.session import ensure_utc


def _rejected(table: str, raw: DataFrame, rules: list) -> DataFrame:
    value = None
    for name, ok in rules:
        shown = F.col(name).cast("string")
        value = F.when(~ok, shown) if value is None else value.when(~ok, shown)
    note_id = F.col("note_id") if table == NOTES_TABLE else F.lit(None)
    return raw.select(F.lit(table).alias("source_table"), loaders.first_failed(rules).alias("rule"), "patient_id",
                      note_id.cast("string").alias("note_id"), value.alias("rejected_value")).where(
        F.col("rule").isNotNull())


def import_exports(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """(typed tables by name, rejected rows) of the three ``<table>.csv`` exports in ``folder``.

    An export that lacks an essential column is refused with an error.
    """
    ensure_utc(spark)
    raw = {t: read_table(spark, f"{folder.rstrip('/')}/{t}.csv") for t in (PATIENTS_TABLE, NOTES_TABLE, EVENTS_TABLE)}
    require_columns(raw[PATIENTS_TABLE], loaders.PATIENT_COLUMNS, PATIENTS_TABLE)
    require_columns(raw[NOTES_TABLE], loaders.NOTE_COLUMNS, NOTES_TABLE)
    require_columns(raw[EVENTS_TABLE], loaders.EVENT_COLUMNS, EVENTS_TABLE)
    named = ("patient_id", F.col("patient_id").isNotNull())
    rules = {PATIENTS_TABLE: [named, *loaders.patient_rules(raw[PATIENTS_TABLE])],
             NOTES_TABLE: loaders.note_rules(raw[NOTES_TABLE]),
             EVENTS_TABLE: loaders.event_rules(raw[EVENTS_TABLE])}
    typed = {"patients": loaders.load_patients(raw[PATIENTS_TABLE].where(named[1])),
             "notes": loaders.load_notes(raw[NOTES_TABLE]), "ae_events": loaders.load_ae_events(raw[EVENTS_TABLE])}
    return typed, reduce(DataFrame.unionByName, [_rejected(t, raw[t], rules[t]) for t in raw])
