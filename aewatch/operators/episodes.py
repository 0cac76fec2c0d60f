"""Adverse-event episodes: mentions of one concept that lie close in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aewatch.config import DAY_US
from aewatch.functions.columns import micros

GAP_DAYS = 14
EPISODE_COLUMNS = ("patient_id", "concept", "episode_start", "episode_end", "n_notes", "max_grade")


def ae_episodes(mentions: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per episode of a patient and concept.

    A mention at most ``gap_days`` after the one before belongs to the same episode. Repeated
    notes count once. ``max_grade`` is null if no mention of the episode has a grade.
    """
    rows = mentions.where(F.col("entity_type") == "AE").groupBy(
        "patient_id", F.col("entity_text").alias("concept"), "timestamp", "note_id").agg(
        F.max("severity_grade").alias("grade"))
    in_order = Window.partitionBy("patient_id", "concept").orderBy("timestamp", "note_id")
    gap = micros(F.col("timestamp")) - F.lag(micros(F.col("timestamp"))).over(in_order)
    opens = rows.withColumn("opens", F.when(gap <= gap_days * DAY_US, 0).otherwise(1))
    numbered = opens.withColumn("episode", F.sum("opens").over(in_order))
    return numbered.groupBy("patient_id", "concept", "episode").agg(
        F.min("timestamp").alias("episode_start"), F.max("timestamp").alias("episode_end"),
        F.countDistinct("note_id").alias("n_notes"), F.max("grade").cast("int").alias("max_grade")).select(*EPISODE_COLUMNS)
