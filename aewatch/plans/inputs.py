"""Derived tables of one data folder.

:class:`Tables` reads the three raw exports of a folder and derives the
loaded, labelled, mention and feature tables on first use. Patients, events, note
times and mentions are written once to the shared output folder and read back, so
that later plans do not parse times or extract mentions again in each branch. The
note text is never copied. Labels and features stay lazy plans over those tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators import features as feat
from aewatch.operators import labels as lab
from aewatch.operators import text
from aewatch.session import ensure_utc
from aewatch.plans.outputs import write_table
from aewatch.sources import loaders
from aewatch.sources.tables import EVENTS_TABLE, NOTES_TABLE, PATIENTS_TABLE, read_named


class Tables:
    """Raw and derived tables of a data folder holding the three exports."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg

    @cached_property
    def raw_patients(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, PATIENTS_TABLE)

    @cached_property
    def raw_notes(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, NOTES_TABLE)

    @cached_property
    def raw_events(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, EVENTS_TABLE)

    @cached_property
    def patients(self) -> DataFrame:
        return write_table(loaders.load_patients(self.raw_patients), "patients")

    @cached_property
    def notes(self) -> DataFrame:
        """Valid notes with their text, read from the export wherever they are used."""
        return loaders.load_notes(self.raw_notes)

    @cached_property
    def note_times(self) -> DataFrame:
        """Valid notes without their text, written once for labels and features."""
        return write_table(self.notes.drop("note_text", "entered_at"), "note_times")

    @cached_property
    def events(self) -> DataFrame:
        return write_table(loaders.load_ae_events(self.raw_events), "ae_events")

    @cached_property
    def labelled(self) -> DataFrame:
        return lab.outcome_labels(self.note_times, self.events, self.cfg)

    @cached_property
    def annotated(self) -> DataFrame:
        return text.annotate(self.notes, self.cfg)

    @cached_property
    def mentions(self) -> DataFrame:
        return write_table(text.extract_mentions(self.notes, self.cfg), "mentions")

    @cached_property
    def features(self) -> DataFrame:
        return feat.feature_matrix(self.labelled, self.mentions, self.patients, self.cfg)

    @cached_property
    def features_compat(self) -> DataFrame:
        return feat.feature_matrix(self.labelled, self.mentions, self.patients, self.cfg,
                                   compat=True)

    @cached_property
    def window_features(self) -> DataFrame:
        return feat.note_window_features(self.labelled, self.mentions, self.cfg)

    @cached_property
    def features_table(self) -> DataFrame:
        """The feature table written once and read back, for jobs that pass over it
        several times (splits, folds, training)."""
        return write_table(self.features, "features")
