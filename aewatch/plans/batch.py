"""The whole batch run: load, label, extract, featurise, train, evaluate, report.

Each stage's table is written to the shared output folder and read back, which
cuts the plan lineage between stages and leaves every intermediate table for
review. A stage that yields no rows stops the later stages cleanly; the run
summary then reports what was done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators import explain, features as feat, labels as lab, reports, text
from aewatch.plans import training
from aewatch.plans.outputs import write_json, write_table
from aewatch.session import ensure_utc
from aewatch.sources import loaders
from aewatch.sources.tables import EVENTS_TABLE, NOTES_TABLE, PATIENTS_TABLE, read_named

SUMMARY_SCHEMA = ("n_patients bigint, n_notes bigint, n_events bigint, n_positive_notes bigint, "
                  "n_mentions bigint, n_feature_rows bigint, trained boolean, roc_auc double, "
                  "average_precision double, brier_score double")


def risk_batch_run(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run every stage over the three exports in ``data_dir``; one summary row."""
    ensure_utc(spark)
    patients = write_table(loaders.load_patients(read_named(spark, data_dir, PATIENTS_TABLE)),
                           "patients")
    notes = write_table(loaders.load_notes(read_named(spark, data_dir, NOTES_TABLE)), "notes")
    events = write_table(loaders.load_ae_events(read_named(spark, data_dir, EVENTS_TABLE)),
                         "ae_events")
    counts = {"n_patients": patients.count(), "n_notes": notes.count(),
              "n_events": events.count()}
    labelled = write_table(lab.outcome_labels(notes, events, cfg), "labelled_notes")
    mentions = write_table(text.extract_mentions(notes, cfg), "mentions")
    features = write_table(feat.feature_matrix(labelled, mentions, patients, cfg), "features")
    counts.update(
        n_positive_notes=labelled.where(F.col("severe_ae_in_period") == 1).count(),
        n_mentions=mentions.count(), n_feature_rows=features.count())
    for name, table in (("ae_frequency", reports.ae_frequency(mentions, cfg)),
                        ("severity_distribution", reports.severity_distribution(mentions)),
                        ("drug_ae_matrix", reports.drug_ae_matrix(mentions, cfg)),
                        ("patient_timeline", reports.patient_timeline(mentions, None, cfg))):
        write_table(table, name)
    metrics = {"roc_auc": None, "average_precision": None, "brier_score": None}
    trained = False
    if counts["n_feature_rows"] > 0:
        run = training.train_and_record(features, data_dir, cfg)
        trained = run.trained
        if trained:
            evaluation = training.save_evaluation(run.scored, cfg)["summary"]
            metrics = {k: evaluation[k] for k in metrics}
            values = explain.shap_values(run.pipeline, run.model_path, run.test)
            write_json(explain.shap_summary(values, cfg.top_shap), "shap_summary")
    row = {**counts, "trained": trained, **metrics}
    names = [c.split(" ")[0] for c in SUMMARY_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row[n] for n in names)], SUMMARY_SCHEMA)
