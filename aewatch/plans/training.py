"""Training, hold-out scoring and evaluation of the risk model over a data folder.

:func:`train` runs the guarded sequence: trainability check, seeded
stratified split, both-class check of both sides, scaler and category index
fitted on the train side, patient-grouped folds, random search, refit of the
best setting, model save, and scoring of the test side. It returns a
:class:`TrainingRun`; when the data cannot train a model the run says so and
carries no scores, and later stages skip cleanly.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators import metrics, model, reports, splits
from aewatch.plans.outputs import output_path, write_json, write_scalars, write_table
from aewatch.session import output_root

EVALUATION_SCHEMA = ("n_test bigint, roc_auc double, average_precision double, brier_score double, "
                     "tn bigint, fp bigint, fn bigint, tp bigint")


@dataclass
class TrainingRun:
    trained: bool
    reason: str = ""
    scored: DataFrame | None = None
    test: DataFrame | None = None
    model_path: str | None = None
    search: DataFrame | None = None
    pipeline: object = None
    outputs: dict = field(default_factory=dict)


def _both_classes(df: DataFrame) -> bool:
    return df.select("target").distinct().count() >= 2


def train(features: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> TrainingRun:
    """Train, save and score the risk model on a (written) feature table."""
    spark = features.sparkSession
    check = splits.trainable_check(features).first()
    if not check["trainable"]:
        return TrainingRun(False, "feature table lacks rows or a class")
    split = write_table(splits.stratified_split(features, cfg), "feature_split")
    train_rows = split.where(F.col("split") == splits.TRAIN).drop("split")
    test_rows = write_table(split.where(F.col("split") == splits.TEST).drop("split"), "test_rows")
    balance = reports.class_balance({"train": (train_rows, "target"),
                                     "test": (test_rows, "target")})
    outputs = {"split_balance": write_json(balance, "split_class_balance")}
    if not (_both_classes(train_rows) and _both_classes(test_rows)):
        return TrainingRun(False, "a split side lacks a class", outputs=outputs)
    prep = model.prepare(train_rows, cfg)
    folds = write_table(splits.group_folds(train_rows, cfg), "group_folds")
    search = write_table(model.random_search(train_rows, folds, cfg, prep), "random_search")
    pipeline = model.fit_model(train_rows, model.best_setting(search), cfg, prep)
    path = model.save_model(pipeline, f"{output_root(spark).rstrip('/')}/models")
    scored = write_table(model.score(model.load_model(path), test_rows), "holdout_scores")
    return TrainingRun(True, "", scored, test_rows, path, search, pipeline, outputs)


def evaluation(scored: DataFrame) -> DataFrame:
    """One row: n_test, roc_auc, average_precision, brier_score, tn, fp, fn, tp."""
    ys = scored.select(F.col("target").cast("int").alias("y"),
                       F.col("probability").cast("double").alias("s"))
    cm = metrics.confusion_matrix(ys).first()
    values = (ys.count(), metrics.roc_auc(ys).first()[0], metrics.average_precision(ys).first()[0],
              metrics.brier_score(ys).first()[0], cm["tn"], cm["fp"], cm["fn"], cm["tp"])
    return scored.sparkSession.createDataFrame(
        [values], EVALUATION_SCHEMA)


def save_evaluation(scored: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> dict:
    """Write scalars, curves, report and confusion matrix as timestamped JSON."""
    ys = scored.select(F.col("target").cast("int").alias("y"),
                       F.col("probability").cast("double").alias("s"))
    summary = evaluation(scored).first().asDict()
    out = {"scalars": write_scalars(scored.sparkSession, "holdout_metrics", summary)}
    for name, df in (("roc_curve", metrics.roc_curve(ys)), ("pr_curve", metrics.pr_curve(ys)),
                     ("calibration_curve", metrics.calibration_curve(ys, cfg)),
                     ("classification_report", metrics.classification_report(ys)),
                     ("confusion_matrix", metrics.confusion_matrix(ys))):
        out[name] = write_json(df, name)
    out["summary"] = summary
    return out


# --- run registry -----------------------------------------------------------
# A finished training run is recorded as one JSON line under ``runs/``: the data
# folder, a fingerprint of the configuration and of all feature rows, and the
# paths of the saved model and of the written split, search and score tables.
# Scoring, evaluation and explanation jobs load the latest matching run instead
# of training again; a new input or configuration gets a new run.

def fingerprint(features: DataFrame, cfg: AEConfig) -> str:
    """Changes with the configuration and with any value of any row, not with their order."""
    columns = sorted(features.columns)
    rows = features.select(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    content = rows.agg(F.count("*"), wide("a"), wide("b")).first()
    return hashlib.sha1(f"{cfg!r}|{columns}|{tuple(content)}".encode()).hexdigest()


def record_run(spark, data_dir: str, key: str, run: TrainingRun, paths: dict) -> None:
    entry = {"data_dir": data_dir, "key": key, "trained": run.trained, "reason": run.reason,
             "model_path": run.model_path, **paths}
    spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(output_path(spark, "runs", "training_run"))


def find_run(spark, data_dir: str, key: str) -> TrainingRun | None:
    """The latest recorded run for this data folder and key, with its tables loaded."""
    root = f"{output_root(spark).rstrip('/')}/runs"
    try:
        lines = spark.read.text(f"{root}/*/")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    # Only the runs of this key come back to the driver.
    matching = lines.where(F.col("value").contains(f'"key": "{key}"')).collect()
    entries = [json.loads(r[0]) for r in matching]
    entries = [e for e in entries if e.get("data_dir") == data_dir and e.get("key") == key]
    if not entries:
        return None
    e = max(entries, key=lambda e: e.get("recorded", ""))
    if not e["trained"]:
        return TrainingRun(False, e.get("reason", ""))
    read = spark.read.parquet
    return TrainingRun(True, "", read(e["scored_path"]), read(e["test_path"]), e["model_path"],
                       read(e["search_path"]), model.load_model(e["model_path"]))


def train_and_record(features: DataFrame, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG,
                     key: str | None = None) -> TrainingRun:
    """Train on the feature table and record the run for later jobs."""
    run = train(features, cfg)
    paths = {"recorded": _now()}
    if run.trained:
        paths.update(scored_path=_path_of(run.scored), test_path=_path_of(run.test),
                     search_path=_path_of(run.search))
    record_run(features.sparkSession, data_dir, key or fingerprint(features, cfg), run, paths)
    return run


def load_or_train(features: DataFrame, data_dir: str, cfg: AEConfig = DEFAULT_CONFIG) -> TrainingRun:
    """The recorded run on the very same feature rows and configuration, else a new one."""
    key = fingerprint(features, cfg)
    return find_run(features.sparkSession, data_dir, key) or train_and_record(features, data_dir, cfg, key)


def _now() -> str:
    import datetime as _dt
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def _path_of(df: DataFrame) -> str:
    """Folder of a table read back by :func:`write_table`."""
    return df.inputFiles()[0].rsplit("/", 1)[0]
