"""Outcome label: is a severe adverse event recorded in the window after a note?

A note at ``t`` is labelled 1 when its patient has an event of grade >= the
severe grade with time in ``(t, t + outcome_days]``. The label is computed once
per distinct (patient, note instant) with two as-of totals over the patient's
severe events (at ``t`` and at ``t + window``) and joined back to the note rows,
so repeated note rows and notes sharing an instant cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aewatch.config import DAY_US, DEFAULT_CONFIG, AEConfig
from aewatch.functions.columns import micros
from aewatch.operators.asof import asof_totals
from aewatch.sources.loaders import EVENTS_SQL, NOTES_SQL

LABEL_COLUMNS = ("note_id", "patient_id", "timestamp", "note_text", "severe_ae_in_period")


def severe_event_history(events: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Severe events collapsed to (patient_id, us, n_severe_events)."""
    return (events.where(F.col("ae_grade") >= cfg.severe_grade)
            .select("patient_id", micros(F.col("ae_timestamp")).alias("us"))
            .groupBy("patient_id", "us").agg(F.count(F.lit(1)).alias("n_severe_events")))


def note_instants(notes: DataFrame) -> DataFrame:
    """Distinct (patient_id, us) instants of the notes."""
    return notes.select("patient_id", micros(F.col("timestamp")).alias("us")).distinct()


def instant_labels(notes: DataFrame, events: DataFrame,
                   cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """(patient_id, us, severe_ae_in_period) for every distinct note instant."""
    window_us = cfg.outcome_days * DAY_US
    inst = note_instants(notes)
    probes = inst.select(
        "patient_id", "us", F.col("us").alias("owner_us"), F.lit("now").alias("probe")
    ).unionByName(inst.select(
        "patient_id", (F.col("us") + F.lit(window_us)).alias("us"),
        F.col("us").alias("owner_us"), F.lit("end").alias("probe")))
    totals = asof_totals(severe_event_history(events, cfg), probes, ["patient_id"],
                         {"n_severe_events": "sum"}, cfg.slice_days * DAY_US,
                         target_rows=cfg.slice_target_rows)
    signed = F.when(F.col("probe") == "end", F.col("n_severe_events")).otherwise(
        -F.col("n_severe_events"))
    return (totals.groupBy("patient_id", F.col("owner_us").alias("us"))
            .agg(F.sum(signed).alias("_n"))
            .select("patient_id", "us", (F.col("_n") > 0).cast("int").alias("severe_ae_in_period")))


def outcome_labels(notes: DataFrame, events: DataFrame,
                   cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every note row with ``severe_ae_in_period`` (1 if a severe event follows).

    The note text is kept where ``notes`` has it.
    """
    labels = instant_labels(notes, events, cfg)
    return (notes.withColumn("us", micros(F.col("timestamp")))
            .join(labels, on=["patient_id", "us"], how="left")
            .select("note_id", "patient_id", "timestamp", *[c for c in notes.columns if c == "note_text"],
                    F.coalesce(F.col("severe_ae_in_period"), F.lit(0)).cast("int")
                    .alias("severe_ae_in_period")))


def label_lead_time(labelled: DataFrame, events: DataFrame,
                    cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each note labelled 1: when the first severe event of its window happened.

    Columns: note_id, patient_id, timestamp, first_severe_event_at, days_to_event
    (floored days from the note to that event). The "first event after t" is an
    as-of total on reversed time: with times negated, the latest severe event
    strictly before ``-t`` is the earliest one strictly after ``t``.
    """
    severe = (events.where(F.col("ae_grade") >= cfg.severe_grade)
              .select("patient_id", (-micros(F.col("ae_timestamp"))).alias("us"))
              .distinct().withColumn("first_rev", F.col("us")))
    positive = labelled.where(F.col("severe_ae_in_period") == 1)
    inst = positive.select("patient_id", micros(F.col("timestamp")).alias("t_us")).distinct()
    probes = inst.select("patient_id", (-F.col("t_us") - 1).alias("us"), "t_us")
    first = asof_totals(severe, probes, ["patient_id"], {"first_rev": "max"},
                        cfg.slice_days * DAY_US, target_rows=cfg.slice_target_rows)
    first = first.select("patient_id", "t_us", (-F.col("first_rev")).alias("e_us"))
    rows = positive.select("note_id", "patient_id", "timestamp",
                           micros(F.col("timestamp")).alias("t_us"))
    return rows.join(first, on=["patient_id", "t_us"], how="left").select(
        "note_id", "patient_id", "timestamp",
        F.timestamp_micros(F.col("e_us")).alias("first_severe_event_at"),
        F.floor((F.col("e_us") - F.col("t_us")) / F.lit(DAY_US)).cast("long")
        .alias("days_to_event"))


def event_mention_concordance(mentions: DataFrame, events: DataFrame, days: int = 7,
                              cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often severe AE mentions and recorded severe events confirm each other.

    A severe mention (AE, grade >= the severe grade) is confirmed when its
    patient has a recorded severe event within ``days`` days of the note, on
    either side; a recorded severe event is confirmed when a severe mention of
    its patient lies within ``days`` days of it. Each side asks as-of totals of
    the other side at ``t + days`` (inclusive) and just before ``t - days``, so
    the check needs no pairing of rows. One row per direction: n_items,
    n_confirmed, share_confirmed.
    """
    window_us = days * DAY_US
    sev_m = (mentions.where((F.col("entity_type") == "AE")
                            & (F.col("severity_grade") >= cfg.severe_grade))
             .select("patient_id", micros(F.col("timestamp")).alias("us")))
    sev_e = (events.where(F.col("ae_grade") >= cfg.severe_grade)
             .select("patient_id", micros(F.col("ae_timestamp")).alias("us")))

    def confirmed(items: DataFrame, other: DataFrame, direction: str) -> DataFrame:
        hist = other.groupBy("patient_id", "us").agg(F.count(F.lit(1)).alias("n"))
        inst = items.groupBy("patient_id", "us").agg(F.count(F.lit(1)).alias("n_items"))
        probes = inst.select("patient_id", (F.col("us") + window_us).alias("us"),
                             F.col("us").alias("owner"), F.lit(1).alias("sign")).unionByName(
            inst.select("patient_id", (F.col("us") - window_us - 1).alias("us"),
                        F.col("us").alias("owner"), F.lit(-1).alias("sign")))
        totals = asof_totals(hist, probes, ["patient_id"], {"n": "sum"}, cfg.slice_days * DAY_US,
                             target_rows=cfg.slice_target_rows)
        hits = (totals.groupBy("patient_id", F.col("owner").alias("us"))
                .agg(F.sum(F.col("n") * F.col("sign")).alias("_hits")))
        per = inst.join(hits, on=["patient_id", "us"], how="left")
        return per.agg(
            F.lit(direction).alias("direction"),
            F.coalesce(F.sum("n_items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce(F.sum(F.when(F.col("_hits") > 0, F.col("n_items"))), F.lit(0))
            .cast("long").alias("n_confirmed"))

    both = confirmed(sev_m, sev_e, "mention_to_event").unionByName(
        confirmed(sev_e, sev_m, "event_to_mention"))
    return both.withColumn("share_confirmed", F.when(
        F.col("n_items") > 0, F.col("n_confirmed") / F.col("n_items")).cast("double"))


# Reference statement of the outcome label in DuckDB SQL over the raw tables:
# an EXISTS subquery per note, independent of the as-of totals above.
OUTCOME_LABELS_SQL = f"""
WITH notes AS ({NOTES_SQL}), events AS ({EVENTS_SQL})
SELECT n.note_id, n.patient_id, n.timestamp, n.note_text,
       CASE WHEN EXISTS (
           SELECT 1 FROM events e
           WHERE e.patient_id = n.patient_id AND e.ae_grade >= 3
             AND e.ae_timestamp > n.timestamp
             AND e.ae_timestamp <= n.timestamp + INTERVAL 30 DAY
       ) THEN 1 ELSE 0 END AS severe_ae_in_period
FROM notes n
"""

LABEL_LEAD_TIME_SQL = f"""
WITH notes AS (SELECT *, row_number() OVER () AS rid FROM ({NOTES_SQL})),
     events AS ({EVENTS_SQL})
SELECT n.note_id, n.patient_id, n.timestamp, min(e.ae_timestamp) AS first_severe_event_at,
       floor((epoch_us(min(e.ae_timestamp)) - epoch_us(n.timestamp)) / 86400000000.0)::BIGINT
           AS days_to_event
FROM notes n
JOIN events e ON e.patient_id = n.patient_id AND e.ae_grade >= 3
             AND e.ae_timestamp > n.timestamp AND e.ae_timestamp <= n.timestamp + INTERVAL 30 DAY
GROUP BY n.rid, n.note_id, n.patient_id, n.timestamp
"""
