"""Batch jobs over a data folder: one function per report or table.

Every job takes ``(spark, data_dir)`` (plus an optional configuration), reads
the three raw exports of that folder, and returns a lazy DataFrame. They are
the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators import features as feat
from aewatch.operators import labels as lab
from aewatch.operators import (
    dosing, explain, late_entries, metrics, model, reports, resampling, review, sequences, splits,
    subgroups, survival, text, vocabulary,
)
from aewatch.plans import batch, calibration, training, validation
from aewatch.plans.outputs import write_table
from aewatch.plans.inputs import Tables
from aewatch.sources import imports, loaders
from aewatch.sources.tables import PROGRESS_NOTES_TABLE, read_named


def _t(spark, data_dir, cfg) -> Tables:
    return Tables(spark, data_dir, cfg)


def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("note_id", "patient_id", *cols)


# --- loading --------------------------------------------------------------

def run_load_patients(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Validated, typed patients table."""
    return _t(spark, data_dir, cfg).patients


def run_load_notes(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Valid notes with typed timestamps, written as the notes table."""
    return write_table(_t(spark, data_dir, cfg).notes, "notes")


def run_load_ae_events(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Valid recorded adverse events with typed time and grade."""
    return _t(spark, data_dir, cfg).events


def import_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed tables and the rejected rows of a folder of CSV exports; return the latter."""
    typed, rejected = imports.import_exports(spark, folder)
    for name, table in typed.items():
        write_table(table, name)
    return write_table(rejected, "rejected_rows")


def run_rejected_row_counts(spark: SparkSession, data_dir: str,
                            cfg: AEConfig = DEFAULT_CONFIG):
    """Rows each loader drops, by table and first failed rule."""
    t = _t(spark, data_dir, cfg)
    return loaders.rejected_row_counts(t.raw_patients, t.raw_notes, t.raw_events)


def run_risk_proxy(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Age-based prior risk per valid patient."""
    return feat.risk_proxy_table(_t(spark, data_dir, cfg).patients)


def run_regimen_features(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Regimen size and configured drug flags per valid patient."""
    return feat.regimen_features(_t(spark, data_dir, cfg).patients, cfg)


# --- labels and features --------------------------------------------------

def run_outcome_labels(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Every valid note labelled 1 when a severe event follows within the window."""
    t = _t(spark, data_dir, cfg)
    return write_table(lab.outcome_labels(t.notes, t.events, cfg), "labelled_notes")


def run_label_lead_time(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Days from each positive note to the first severe event that makes it positive."""
    t = _t(spark, data_dir, cfg)
    return lab.label_lead_time(t.labelled, t.events, cfg)


def run_event_mention_concordance(spark: SparkSession, data_dir: str,
                                  cfg: AEConfig = DEFAULT_CONFIG):
    """Share of severe mentions with a recorded severe event within 7 days, and vice versa."""
    t = _t(spark, data_dir, cfg)
    return lab.event_mention_concordance(t.mentions, t.events, 7, cfg)


def run_baseline_join(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Each labelled note with its patient's baseline columns."""
    t = _t(spark, data_dir, cfg)
    return feat.baseline_join(t.labelled, t.patients, cfg)


def _window_job(*cols):
    """Window columns of every note; a column may be a function of the configuration."""
    def job(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
        names = [c if isinstance(c, str) else c(cfg) for c in cols]
        return _keyed(feat.window_columns(_t(spark, data_dir, cfg).window_features, cfg), *names)
    return job


run_days_since_last_ae = _window_job("days_since_last_ae")
run_days_since_last_severe_ae = _window_job("days_since_last_severe_ae")
run_lookback_aggregates = _window_job("n_ae_mentions_lw", "n_severe_ae_lw", "max_severity_lw")
run_recent_aggregates = _window_job("n_ae_mentions_rw", "n_severe_ae_rw", "max_severity_rw")
run_severe_ratio = _window_job("ratio_severe_ae_rw")
run_severity_trend = _window_job("severity_increased_recently")
run_concept_count = _window_job(lambda cfg: feat.concept_count_name(cfg.tracked_concept))
run_high_grade_count = _window_job(feat.high_grade_name)
for _job, _doc in (
    (run_days_since_last_ae, "Days since the patient's last AE mention before each note."),
    (run_days_since_last_severe_ae, "Days since the last severe AE mention before each note."),
    (run_lookback_aggregates, "AE mention counts and top grade over the look-back window."),
    (run_recent_aggregates, "AE mention counts and top grade over the recent window."),
    (run_severe_ratio, "Share of severe AE mentions in the recent window."),
    (run_severity_trend, "Whether the recent top grade exceeds the older top grade."),
    (run_concept_count, "Recent mentions of the tracked concept."),
    (run_high_grade_count, "Grade 4+ AE mentions in the look-back window."),
):
    _job.__doc__ = _doc


def run_days_since_last_note(spark: SparkSession, data_dir: str,
                             cfg: AEConfig = DEFAULT_CONFIG):
    """Days since the patient's previous note."""
    return feat.note_gaps(_t(spark, data_dir, cfg).labelled, cfg)


def run_note_history(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Each note paired with the earlier AE mentions of its patient in the look-back."""
    t = _t(spark, data_dir, cfg)
    return feat.note_history(t.labelled, t.mentions, cfg)


def run_feature_matrix(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """The 26-column point-in-time feature table (written to the output folder)."""
    return _t(spark, data_dir, cfg).features_table


def run_feature_matrix_compat(spark: SparkSession, data_dir: str,
                              cfg: AEConfig = DEFAULT_CONFIG):
    """The feature table with literal last-event and gated grade-4 counting."""
    return _t(spark, data_dir, cfg).features_compat


def run_feature_drift(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Monthly mean and non-zero share of every numeric model input."""
    t = _t(spark, data_dir, cfg)
    timed = feat.feature_matrix(t.labelled, t.mentions, t.patients, cfg, keep_timestamp=True)
    return feat.feature_drift(timed, cfg)


def run_late_entry_effect(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG,
                          waits: tuple[int, ...] = late_entries.WAITS):
    """Feature rows per month that late notes and events changed after they were first scored."""
    t = _t(spark, data_dir, cfg)
    mentions = text.extract_mentions(t.notes, cfg, keep=("entered_at",))
    return late_entries.late_entry_effect(late_entries.changes_after_scoring(t.notes, mentions, t.events, cfg, waits))


def run_baseline_only_features(spark: SparkSession, data_dir: str,
                               cfg: AEConfig = DEFAULT_CONFIG):
    """Feature rows of known patients without text features."""
    t = _t(spark, data_dir, cfg)
    return feat.baseline_only_features(t.labelled, t.patients, cfg)


# --- text -----------------------------------------------------------------

def run_note_tokens(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Positioned tokens of every valid note."""
    return text.note_tokens(_t(spark, data_dir, cfg).notes)


def run_entity_spans(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Non-overlapping AE and drug phrase spans."""
    return text.entity_spans(_t(spark, data_dir, cfg).annotated)


def run_severity_spans(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Every severity phrase occurrence with its grade."""
    return text.severity_spans(_t(spark, data_dir, cfg).annotated)


def run_severity_links(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """The severity phrase linked to each AE span."""
    return text.severity_links(_t(spark, data_dir, cfg).annotated)


def run_negation_flags(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Negated or affirmed, per AE span."""
    return text.negation_flags(_t(spark, data_dir, cfg).annotated)


def run_normalize_terms(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Normal form of every matched surface text."""
    return text.normalize_terms(_t(spark, data_dir, cfg).annotated)


def run_extract_mentions(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Affirmed AE and drug mentions of every valid note."""
    return _t(spark, data_dir, cfg).mentions


def run_extraction_counts(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Notes processed and AE spans kept or negated."""
    return text.extraction_counts(_t(spark, data_dir, cfg).annotated)


def run_annotation_audit(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Every entity and severity span for review, negated ones included."""
    return text.annotation_audit(_t(spark, data_dir, cfg).annotated)


def run_mention_flags(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Mentions with AE and severe flags."""
    return text.mention_flags(_t(spark, data_dir, cfg).mentions, cfg)


def run_graded_mentions(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """AE mentions with a linked grade."""
    return text.graded_mentions(_t(spark, data_dir, cfg).mentions)


def run_renamed_mentions(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Mentions whose normal form differs from the written text."""
    return text.renamed_mentions(_t(spark, data_dir, cfg).mentions)


def run_vocabulary_candidates(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG,
                              min_notes: int = 5):
    """Recurring phrases the vocabulary lacks, and how often severe events follow them."""
    t = _t(spark, data_dir, cfg)
    return vocabulary.candidates(lab.outcome_labels(t.notes, t.events, cfg), cfg, min_notes)


def run_drug_dosing(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Dose, frequency and duration of every drug mentioned in the progress notes."""
    raw = read_named(spark, data_dir, PROGRESS_NOTES_TABLE)
    found = dosing.drug_dosing(loaders.load_notes(raw), cfg)
    return found.withColumn("note_id", F.col("note_id").cast(raw.schema["note_id"].dataType))


# --- reports --------------------------------------------------------------

def run_ae_frequency(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Top AE concepts by affirmed mentions."""
    return reports.ae_frequency(_t(spark, data_dir, cfg).mentions, cfg)


def run_severity_distribution(spark: SparkSession, data_dir: str,
                              cfg: AEConfig = DEFAULT_CONFIG):
    """AE mentions per linked grade."""
    return reports.severity_distribution(_t(spark, data_dir, cfg).mentions)


def run_note_concepts(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Distinct concepts per note and entity class."""
    return reports.note_concepts(_t(spark, data_dir, cfg).mentions)


def run_drug_ae_pairs(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Drugs and AE concepts found in the same note."""
    return reports.drug_ae_pairs(_t(spark, data_dir, cfg).mentions)


def run_drug_ae_signals(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Reporting odds ratio of every drug and concept found in the same note."""
    t = _t(spark, data_dir, cfg)
    return reports.drug_ae_signals(t.note_times, t.mentions)


def run_regimen_event_rates(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Patients per configured drug and their share with a recorded severe event."""
    t = _t(spark, data_dir, cfg)
    return reports.regimen_event_rates(t.patients, t.events, cfg)


def run_event_free_time(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Share of patients still free of severe events as time passes, per regimen drug."""
    t = _t(spark, data_dir, cfg)
    return survival.event_free_time(t.patients, t.note_times, t.events, cfg)


def run_severe_event_sequences(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG,
                               min_visits: int = sequences.MIN_VISITS):
    """Orders of adverse events before a visit, and how often a severe event follows them."""
    t = _t(spark, data_dir, cfg)
    return sequences.severe_event_sequences(t.labelled, t.mentions, min_visits, cfg)


def run_top_pairs(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Notes per drug and concept pair among the most mentioned."""
    return reports.top_pairs(_t(spark, data_dir, cfg).mentions, cfg)


def run_drug_ae_matrix(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Zero-filled co-occurrence grid of top drugs and concepts."""
    return reports.drug_ae_matrix(_t(spark, data_dir, cfg).mentions, cfg)


def run_patient_timeline(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG,
                         patient_ids: list[str] | None = None):
    """Graded AE mentions per patient in time order."""
    return reports.patient_timeline(_t(spark, data_dir, cfg).mentions, patient_ids, cfg)


def run_graded_cohort(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Patients with at least one graded AE mention."""
    return reports.graded_cohort(_t(spark, data_dir, cfg).mentions)


def run_sample_notes(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Seeded review sample of valid notes."""
    return reports.sample_notes(_t(spark, data_dir, cfg).notes, cfg)


def run_table_overview(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Row counts of raw and derived tables."""
    t = _t(spark, data_dir, cfg)
    return reports.table_overview({
        "patient_baseline": t.raw_patients, "clinical_notes": t.raw_notes,
        "recorded_ae_events": t.raw_events, "patients": t.patients, "notes": t.notes,
        "ae_events": t.events, "labelled_notes": t.labelled,
        "positive_notes": t.labelled.where(F.col("severe_ae_in_period") == 1),
        "mentions": t.mentions, "features": t.features,
    })


def run_class_balance(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Label counts and shares of labelled notes and feature rows."""
    t = _t(spark, data_dir, cfg)
    return reports.class_balance({"labelled_notes": (t.labelled, "severe_ae_in_period"),
                                  "features": (t.features, "target")})


# --- metrics on the stand-in score ----------------------------------------

def _scored(spark, data_dir, cfg):
    return metrics.standin_score(_t(spark, data_dir, cfg).features)


def run_confusion_matrix(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Confusion counts of the stand-in score at 0.5."""
    return metrics.confusion_matrix(_scored(spark, data_dir, cfg))


def run_classification_report(spark: SparkSession, data_dir: str,
                              cfg: AEConfig = DEFAULT_CONFIG):
    """Per-class precision, recall, F1 of the stand-in score."""
    return metrics.classification_report(_scored(spark, data_dir, cfg))


def run_roc_curve(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """ROC points of the stand-in score."""
    return metrics.roc_curve(_scored(spark, data_dir, cfg))


def run_roc_auc(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Area under the ROC curve of the stand-in score."""
    return metrics.roc_auc(_scored(spark, data_dir, cfg))


def run_pr_curve(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Precision-recall points of the stand-in score."""
    return metrics.pr_curve(_scored(spark, data_dir, cfg))


def run_average_precision(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Average precision of the stand-in score."""
    return metrics.average_precision(_scored(spark, data_dir, cfg))


def run_brier_score(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Brier score of the stand-in score."""
    return metrics.brier_score(_scored(spark, data_dir, cfg))


def run_calibration_curve(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Calibration bins of the stand-in score."""
    return metrics.calibration_curve(_scored(spark, data_dir, cfg), cfg)


# --- model ----------------------------------------------------------------

SCORED_SCHEMA = ("note_id string, patient_id string, target int, probability double, "
                 "predicted_class int")


def run_trainable_check(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Whether the feature table can train a model."""
    return splits.trainable_check(_t(spark, data_dir, cfg).features)


def run_class_weight(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Negatives per positive over all feature rows."""
    return splits.class_weight(_t(spark, data_dir, cfg).features)


def _ids(df: DataFrame) -> DataFrame:
    return df.select("note_id", "patient_id", F.col("target").cast("int"), "split")


def run_stratified_split(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Seeded 80/20 row split keeping the class mix."""
    return _ids(splits.stratified_split(_t(spark, data_dir, cfg).features_table, cfg))


def run_patient_split(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Seeded 80/20 split by patient."""
    return _ids(splits.patient_split(_t(spark, data_dir, cfg).features_table, cfg))


def run_standardize(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Numeric feature columns z-scored with statistics of all feature rows."""
    return model.standardize(_t(spark, data_dir, cfg).features_table, None, cfg)


def run_group_folds(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Five patient-grouped folds over all feature rows."""
    return splits.group_folds(_t(spark, data_dir, cfg).features_table, cfg)


SEARCH_SCHEMA = ("setting_no int, n_trees int, learning_rate double, max_leaves int, "
                 "max_depth int, feature_share double, row_share double, l1_penalty double, "
                 "l2_penalty double, mean_ap double, is_best boolean")


def _training(spark: SparkSession, data_dir: str, cfg: AEConfig) -> training.TrainingRun:
    """The recorded training run on the folder's present feature rows, trained if absent."""
    return training.load_or_train(_t(spark, data_dir, cfg).features_table, data_dir, cfg)


def run_random_search(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Grouped-fold average precision of the drawn settings on the train side; the best
    setting is refit and saved by the same run."""
    run = training.train_and_record(_t(spark, data_dir, cfg).features_table, data_dir, cfg)
    return run.search if run.trained else spark.createDataFrame([], SEARCH_SCHEMA)


def run_train_risk_model(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Scores of the hold-out notes by the tuned, saved model (empty when untrainable)."""
    run = training.train_and_record(_t(spark, data_dir, cfg).features_table, data_dir, cfg)
    return run.scored if run.trained else spark.createDataFrame([], SCORED_SCHEMA)


def run_score_notes(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """All feature rows scored by the saved model, loaded back from its path."""
    run = _training(spark, data_dir, cfg)
    if not run.trained:
        return spark.createDataFrame([], SCORED_SCHEMA)
    return model.score(model.load_model(run.model_path), _t(spark, data_dir, cfg).features_table)


def run_evaluate_holdout(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Hold-out metrics of the trained model (saved as JSON alongside)."""
    run = _training(spark, data_dir, cfg)
    if not run.trained:
        return training.evaluation(spark.createDataFrame([], SCORED_SCHEMA))
    summary = training.save_evaluation(run.scored, cfg)["summary"]
    return spark.createDataFrame([tuple(summary.values())], training.EVALUATION_SCHEMA)


def run_holdout_intervals(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG, resamples: int = 1_000):
    """Confidence limits of the hold-out metrics, from resampled patients."""
    run = _training(spark, data_dir, cfg)
    if not run.trained:
        return spark.createDataFrame([], resampling.LIMITS_SCHEMA)
    values = training.evaluation(run.scored).first().asDict()
    scored = run.scored.select("patient_id", F.col("target").alias("y"), F.col("probability").alias("s"))
    return resampling.metric_limits(scored, values, resamples, seed=cfg.seed)


def run_subgroup_performance(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Hold-out metrics per cancer type, decade of age and regimen drug."""
    run = _training(spark, data_dir, cfg)
    if not run.trained:
        return spark.createDataFrame([], subgroups.PERFORMANCE_SCHEMA)
    return subgroups.subgroup_performance(run.pipeline, run.test, cfg)


def run_recalibrated_scores(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Hold-out scores as risks that match the event rates seen in training."""
    features = _t(spark, data_dir, cfg).features_table
    run = training.load_or_train(features, data_dir, cfg)
    if not run.trained:
        return spark.createDataFrame([], calibration.CALIBRATED_SCHEMA)
    return calibration.recalibrated_scores(run, features, cfg)


def run_shap_values(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Tree Shapley contributions of every model input for each hold-out note."""
    run = _training(spark, data_dir, cfg)
    if not run.trained:
        return spark.createDataFrame([], explain.SHAP_SCHEMA)
    return explain.shap_values(run.pipeline, run.model_path, run.test)


def run_shap_summary(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """The model inputs with the largest mean absolute contribution."""
    return explain.shap_summary(run_shap_values(spark, data_dir, cfg), cfg.top_shap)


def run_patient_risk_trajectory(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """The saved model's probability of every note in time order, with that of the visit before."""
    run, t = _training(spark, data_dir, cfg), _t(spark, data_dir, cfg)
    if not run.trained:
        return spark.createDataFrame([], review.TRAJECTORY_SCHEMA)
    timed = feat.feature_matrix(t.labelled, t.mentions, t.patients, cfg, keep_timestamp=True)
    return review.risk_trajectory(write_table(review.score_timed(run.pipeline, timed), "timed_scores"), cfg)


def run_review_worklist(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """Hold-out notes flagged as high risk, with score drivers and recent adverse events."""
    run, t = _training(spark, data_dir, cfg), _t(spark, data_dir, cfg)
    if not run.trained:
        return spark.createDataFrame([], review.WORKLIST_SCHEMA)
    timed = feat.feature_matrix(t.labelled, t.mentions, t.patients, cfg, keep_timestamp=True)
    return review.worklist(run.pipeline, run.model_path, run.test, timed, feat.note_history(t.labelled, t.mentions, cfg))


def run_temporal_validation(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG,
                            setting: model.Setting = validation.QUARTER_SETTING):
    """Metrics of each quarter's notes by a model of the notes before it."""
    t = _t(spark, data_dir, cfg)
    timed = feat.feature_matrix(t.labelled, t.mentions, t.patients, cfg, keep_timestamp=True)
    return validation.temporal_validation(write_table(timed, "timed_features"), cfg, setting)


def run_risk_batch_run(spark: SparkSession, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG):
    """The whole batch run over a data folder; one summary row."""
    return batch.risk_batch_run(spark, data_dir, cfg)
