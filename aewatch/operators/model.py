"""Risk model: scaler, seeded random search, class-weighted gradient-boosted trees.

The model is a ``pyspark.ml`` :class:`PipelineModel` of JVM stages only, so it
saves and loads with Spark's own writers and scores inside the JVM:

1. a z-score scaler, fitted with one aggregation (mean and population
   deviation per numeric column) and frozen as a :class:`SQLTransformer`
   statement with literal constants;
2. a :class:`StringIndexerModel` for ``cancer_type`` (unseen values kept);
3. a :class:`VectorAssembler`;
4. a :class:`GBTClassificationModel` trained with a positive-class weight.

The search trains each (setting, fold) model as one Spark task on a broadcast matrix
of bounded size (:mod:`aewatch.operators.boosting`); the best setting is refit on all
training rows with Spark's own learner.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import math
import random
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators import boosting, metrics
from aewatch.operators import features as feat

# Executors unpickle the learner by value, without this package on their path.
cloudpickle.register_pickle_by_value(boosting)

CATEGORICAL = "cancer_type"
INDEXED = "cancer_type_index"
VECTOR = "features"
LABEL = "target"
WEIGHT = "_weight"


# --- scaler -----------------------------------------------------------------

def _double_literal(v: float) -> str:
    return repr(float(v)) + "D"


def fit_scaler(train: DataFrame, numeric: list[str], passthrough: list[str]) -> SQLTransformer:
    """Z-score statement learnt from ``train``: (x - mean) / population deviation.

    A column with zero deviation maps to 0. One aggregation job; the constants
    are frozen into the statement, which saves with the pipeline.
    """
    aggs = []
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    stats = train.agg(*aggs).first()
    exprs = [f"`{c}`" for c in passthrough]
    for c in numeric:
        mean, dev = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        if dev == 0.0 or math.isnan(dev):
            exprs.append(f"0D AS `{c}`")
        else:
            exprs.append(f"(CAST(`{c}` AS DOUBLE) - {_double_literal(mean)}) / "
                         f"{_double_literal(dev)} AS `{c}`")
    return SQLTransformer(statement=f"SELECT {', '.join(exprs)} FROM __THIS__")


def standardize(features: DataFrame, train: DataFrame | None = None,
                cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feature rows with numeric columns z-scored by statistics of ``train``."""
    numeric = feat.numeric_feature_columns(cfg)
    keep = ["note_id", "patient_id", LABEL, CATEGORICAL]
    scaler = fit_scaler(features if train is None else train, numeric, keep)
    return scaler.transform(features.select(*keep, *numeric))


# --- search space -----------------------------------------------------------

@dataclass(frozen=True)
class Setting:
    setting_no: int
    n_trees: int
    learning_rate: float
    max_leaves: int
    max_depth: int
    feature_share: float
    row_share: float
    l1_penalty: float
    l2_penalty: float

    def tree_depth(self) -> int:
        """Spark depth: enough levels for the leaf budget, capped by a positive depth."""
        depth = max(1, math.ceil(math.log2(self.max_leaves)))
        return min(depth, self.max_depth) if self.max_depth > 0 else depth

    def min_gain(self) -> float:
        return self.l1_penalty * 1e-3

    def min_rows(self) -> int:
        return 1 + int(round(20 * self.l2_penalty))

    def classifier(self, cfg: AEConfig, max_bins: int) -> GBTClassifier:
        """GBT with this setting. The penalties have no Spark counterpart: L1 sets a
        minimum split gain and L2 a minimum leaf size, both pruning weak splits."""
        return GBTClassifier(
            featuresCol=VECTOR, labelCol="_label", weightCol=WEIGHT, seed=cfg.seed,
            maxIter=self.n_trees, stepSize=self.learning_rate, maxDepth=self.tree_depth(),
            featureSubsetStrategy=str(self.feature_share), subsamplingRate=self.row_share,
            minInfoGain=self.min_gain(), minInstancesPerNode=self.min_rows(),
            maxBins=max_bins)


def draw_settings(cfg: AEConfig = DEFAULT_CONFIG) -> list[Setting]:
    """``cfg.n_search`` distinct settings drawn with the seed from the search grid."""
    space = cfg.search_space
    names = ["n_trees", "learning_rate", "max_leaves", "max_depth", "feature_share",
             "row_share", "l1_penalty", "l2_penalty"]
    grid = list(itertools.product(*[space[n] for n in names]))
    picks = random.Random(cfg.seed).sample(range(len(grid)), min(cfg.n_search, len(grid)))
    return [Setting(i + 1, *grid[j]) for i, j in enumerate(picks)]


def settings_frame(spark, settings: list[Setting]) -> DataFrame:
    rows = [asdict(s) for s in settings]
    return spark.createDataFrame(
        rows, "setting_no int, n_trees int, learning_rate double, max_leaves int, max_depth int, "
              "feature_share double, row_share double, l1_penalty double, l2_penalty double")


# --- preparation ------------------------------------------------------------

@dataclass
class Prepared:
    scaler: SQLTransformer
    indexer: object
    assembler: VectorAssembler
    max_bins: int
    positive_weight: float


def prepare(train: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> Prepared:
    """Fit the scaler and the category index on training rows; read the class weight."""
    numeric = feat.numeric_feature_columns(cfg)
    scaler = fit_scaler(train, numeric, ["note_id", "patient_id", LABEL, CATEGORICAL])
    indexer = StringIndexer(inputCol=CATEGORICAL, outputCol=INDEXED, handleInvalid="keep",
                            stringOrderType="alphabetAsc").fit(train)
    assembler = VectorAssembler(inputCols=[*numeric, INDEXED], outputCol=VECTOR)
    n_categories = len(indexer.labels) + 1
    w = train.agg(F.count_if(F.col(LABEL) == 0).alias("n"),
                  F.count_if(F.col(LABEL) == 1).alias("p")).first()
    weight = (w["n"] / w["p"]) if w["p"] else 1.0
    return Prepared(scaler, indexer, assembler, max(32, n_categories + 1), float(weight))


def assemble(prep: Prepared, rows: DataFrame) -> DataFrame:
    """Scaled, indexed and assembled rows with label and weight columns."""
    scaled = prep.scaler.transform(rows)
    vec = prep.assembler.transform(prep.indexer.transform(scaled))
    return vec.select("note_id", "patient_id", LABEL, VECTOR,
                      F.col(LABEL).cast("double").alias("_label"),
                      F.when(F.col(LABEL) == 1, F.lit(prep.positive_weight))
                      .otherwise(F.lit(1.0)).alias(WEIGHT))


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


# --- search -----------------------------------------------------------------

# Tree learning runs several small jobs per tree, so the cached partitions follow the
# number of rows, not of cores: small training sets stay in one partition (one task per
# job), larger ones get one per 25,000 rows up to 12, and more only when those are full.
LEAST_ROWS, MOST_ROWS, COMMON_PARTITIONS = 25_000, 500_000, 12


def _partitions(n: int) -> int:
    return max(1, min(math.ceil(n / LEAST_ROWS), COMMON_PARTITIONS), math.ceil(n / MOST_ROWS))


def _cached(df: DataFrame) -> DataFrame:
    parts = _partitions(df.count())
    # Hash partitioning and a sort on the row keys fix the row order, so seeded
    # row sampling inside the trees gives the same model on every run.
    keys = [c for c in ("patient_id", "note_id", LABEL) if c in df.columns]
    out = (df.repartition(parts, *keys).sortWithinPartitions(*keys)
           .persist(StorageLevel.MEMORY_AND_DISK))
    out.count()
    return out


def _search_matrix(train: DataFrame, folds: DataFrame, cfg: AEConfig, prep: Prepared):
    """(vectors, labels, weights, folds) of at most about ``cfg.search_rows`` training rows, and
    all rows (x, _label, fold) if those are only a sample."""
    total = train.count()
    rows = assemble(prep, train).join(folds, on="patient_id", how="inner")
    everything = None
    if total > cfg.search_rows:
        everything = rows.select(vector_to_array(VECTOR).alias("x"), "_label", "fold")
        share = int(cfg.search_rows / total * (1 << 30))
        rows = rows.where(F.pmod(F.xxhash64("patient_id", "note_id"), F.lit(1 << 30)) < share)
    got = (rows.select("patient_id", "note_id", vector_to_array(VECTOR).alias("x"), "_label", WEIGHT, "fold")
           .orderBy("patient_id", "note_id", "_label", "x").toPandas())
    return (np.vstack(got["x"].to_numpy()), got["_label"].to_numpy(), got[WEIGHT].to_numpy(),
            got["fold"].to_numpy(), everything)


SCORED_TOGETHER = 100_000


def held_out_precision(rows: DataFrame, cuts: list, models: dict[int, list[tuple]]) -> list[tuple[int, float]]:
    """(setting_no, average precision) of each model over all ``rows`` (x, _label, fold) of its fold.

    ``models`` holds (setting_no, learning rate, trees) by the fold that was held out.
    """
    shared = rows.sparkSession.sparkContext.broadcast((cuts, models))
    apply_cuts, scores_of = boosting.apply_cuts, boosting.model_scores

    def gathered(batches):
        """Batches joined to many rows each, as every tree costs a little however few they are."""
        import pandas as pd
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= SCORED_TOGETHER:
                yield pd.concat(held)
                held, n = [], 0
        if held:
            yield pd.concat(held)

    def scored(batches):
        import pandas as pd
        cuts, models = shared.value
        for batch in gathered(batches):
            for fold, part in batch.groupby("fold"):
                binned = apply_cuts(np.vstack(part["x"].to_numpy()), cuts)
                for no, rate, trees in models.get(int(fold), []):
                    yield pd.DataFrame({"setting_no": no, "fold": int(fold), "y": part["_label"].astype(int),
                                        "s": scores_of(binned, len(cuts) - 1, rate, trees)})

    table = rows.mapInPandas(scored, "setting_no int, fold int, y int, s double")
    found = metrics.average_precision_by(table, ["setting_no", "fold"]).collect()
    return [(r["setting_no"], r["average_precision"]) for r in found]


def random_search(train: DataFrame, folds: DataFrame, cfg: AEConfig = DEFAULT_CONFIG,
                  prep: Prepared | None = None) -> DataFrame:
    """Mean held-out-fold average precision of each drawn setting; best flagged.

    ``train`` holds feature rows, ``folds`` (patient_id, fold). The binned training rows
    are broadcast, and each (setting, fold) model is one task that trains on the other
    folds' rows and scores its own. ``cfg.search_rows`` bounds the broadcast: of more
    rows, a fixed sample serves to fit, and every row of the held-out folds is scored.
    """
    prep = prep or prepare(train, cfg)
    x, label, weight, fold, everything = _search_matrix(train, folds, cfg, prep)
    settings, fold_ids = draw_settings(cfg), sorted(set(fold.tolist()))
    spark, categorical, bins = train.sparkSession, x.shape[1] - 1, prep.max_bins
    cuts, sampled = boosting.column_cuts(x, categorical, bins), everything is not None
    shared = spark.sparkContext.broadcast((boosting.apply_cuts(x, cuts), label, weight, fold))
    scores_of, precision_of = boosting.boosted_scores, boosting.average_precision
    tasks = [(s.setting_no, int(f), s.n_trees, s.learning_rate, s.tree_depth(), s.feature_share, s.row_share,
              s.min_gain(), s.min_rows()) for s in settings for f in fold_ids]
    # The longest fits start first, so that none of them runs alone at the end.
    tasks.sort(key=lambda t: -t[2] * t[4])
    seed = cfg.seed

    def fit(task):
        binned, y, w, own = shared.value
        setting, held, *options = task
        out = own == held
        if sampled:
            trees = []
            scores_of(binned[~out], bins, categorical, y[~out], w[~out], *options, seed + held, trees)
            return held, (setting, options[1], trees)
        sums = scores_of(binned, bins, categorical, y, np.where(out, 0.0, w), *options, seed + held)
        return setting, precision_of(y[out], sums[out])

    fits = spark.sparkContext.parallelize(tasks, len(tasks)).map(fit).collect()
    if sampled:
        models: dict[int, list[tuple]] = {}
        for held, fitted in fits:
            models.setdefault(held, []).append(fitted)
        fits = held_out_precision(everything, cuts, models)
    by_setting: dict[int, list[float]] = {}
    for no, ap in sorted(fits):
        by_setting.setdefault(no, []).append(ap)
    means = {no: sum(v) / len(v) for no, v in by_setting.items()}
    best = min(means, key=lambda no: (-means[no], no))
    table = settings_frame(spark, settings)
    scores = spark.createDataFrame([(no, means[no], no == best) for no in sorted(means)],
                                   "setting_no int, mean_ap double, is_best boolean")
    return table.join(scores, on="setting_no").orderBy("setting_no")


def best_setting(search: DataFrame) -> Setting:
    row = search.where(F.col("is_best")).first()
    return Setting(**{k: row[k] for k in Setting.__dataclass_fields__})


def fit_model(train: DataFrame, setting: Setting, cfg: AEConfig = DEFAULT_CONFIG,
              prep: Prepared | None = None) -> PipelineModel:
    """Refit one setting on all training rows; return the whole scoring pipeline."""
    prep = prep or prepare(train, cfg)
    data = _cached(assemble(prep, train))
    try:
        gbt = setting.classifier(cfg, prep.max_bins).fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[prep.scaler, prep.indexer, prep.assembler, gbt])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(note_id, patient_id, target, probability, predicted_class) of feature rows."""
    out = positive_probability(model.transform(rows))
    return out.select("note_id", "patient_id", F.col(LABEL).cast("int").alias(LABEL),
                      F.col("probability").cast("double").alias("probability"),
                      (F.col("probability") > 0.5).cast("int").alias("predicted_class"))


def timestamped(prefix: str) -> str:
    return f"{prefix}_{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%d_%H%M%S_%f')}"


def save_model(model: PipelineModel, folder: str, prefix: str = "risk_model") -> str:
    """Write the pipeline under ``folder/<prefix>_<timestamp>``; return the path."""
    path = f"{folder.rstrip('/')}/{timestamped(prefix)}"
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
