"""Time until a severe event, with patients followed for different spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.functions.columns import floored_days, micros
from aewatch.operators import features as feat
from aewatch.sources.loaders import EVENTS_SQL, NOTES_SQL


def follow_up(note_times: DataFrame, events: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """(patient_id, day, failed) of each patient with notes.

    Time runs from the first note to the first severe event after it (``failed`` is 1), else to the
    latest note or event of any grade.
    """
    notes = note_times.groupBy("patient_id").agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("last_note"))
    seen = events.groupBy("patient_id", "ae_timestamp").agg(F.max("ae_grade").alias("grade"))
    severe = (F.col("grade") >= cfg.severe_grade) & (F.col("ae_timestamp") > F.col("start"))
    times = notes.join(seen, "patient_id", "left").groupBy("patient_id", "start", "last_note").agg(
        F.min(F.when(severe, F.col("ae_timestamp"))).alias("event"), F.max("ae_timestamp").alias("last_event"))
    end = F.coalesce("event", F.greatest("last_note", "last_event"))
    return times.select("patient_id", floored_days(micros(end), micros(F.col("start"))).alias("day"),
                        F.col("event").isNotNull().cast("int").alias("failed"))


def event_free_time(patients: DataFrame, note_times: DataFrame, events: DataFrame,
                    cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product-limit estimate of the share free of severe events, per regimen drug and day with an event.

    Columns: drug, day, n_at_risk, n_events, event_free_share. Patients are counted per drug and day
    first, so the running totals pass over days, not patients.
    """
    drugs = F.array_compact(F.array(*[F.when(F.col(feat.drug_flag_name(d)) == 1, F.lit(d)) for d in cfg.drugs]))
    taking = feat.regimen_features(patients, cfg).select("patient_id", F.explode(drugs).alias("drug"))
    days = taking.join(follow_up(note_times, events, cfg), "patient_id").groupBy("drug", "day").agg(
        F.count("*").alias("n"), F.sum("failed").alias("n_events"))
    still = Window.partitionBy("drug").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("drug").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("n_at_risk", F.sum("n").over(still)).where(F.col("n_events") > 0).select(
        "drug", F.col("day").cast("int").alias("day"), "n_at_risk", "n_events",
        F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(so_far).alias("event_free_share"))


# The same estimate with the default drugs, in DuckDB SQL over the raw tables.
EVENT_FREE_TIME_SQL = f"""
WITH notes AS ({NOTES_SQL}), events AS ({EVENTS_SQL}),
     starts AS (SELECT patient_id, min(timestamp) AS start, max(timestamp) AS last_note FROM notes GROUP BY patient_id),
     times AS (
         SELECT s.patient_id, s.start,
                (SELECT min(e.ae_timestamp) FROM events e WHERE e.patient_id = s.patient_id AND e.ae_grade >= 3
                     AND e.ae_timestamp > s.start) AS event,
                greatest(s.last_note, (SELECT max(e.ae_timestamp) FROM events e WHERE e.patient_id = s.patient_id))
                    AS last_seen
         FROM starts s),
     taking AS (
         SELECT d.drug, t.event IS NOT NULL AS failed,
                floor((epoch_us(coalesce(t.event, t.last_seen)) - epoch_us(t.start)) / 86400000000.0)::INTEGER AS day
         FROM times t JOIN ({feat.PATIENTS_SQL}) p ON p.patient_id = t.patient_id
         JOIN (SELECT unnest(['Cisplatin', 'Paclitaxel', 'Pembrolizumab', 'Letrozole', 'Trastuzumab', 'Oxaliplatin'])
                   AS drug) d ON list_contains(p.treatment_regimen, d.drug)),
     days AS (
         SELECT a.drug, a.day, count(*) FILTER (WHERE a.failed) AS n_events,
                (SELECT count(*) FROM taking b WHERE b.drug = a.drug AND b.day >= a.day) AS n_at_risk
         FROM taking a GROUP BY a.drug, a.day)
SELECT drug, day, n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY drug ORDER BY day) AS event_free_share
FROM days WHERE n_events > 0
"""
