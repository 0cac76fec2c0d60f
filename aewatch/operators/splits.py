"""Training-set checks, class weights, seeded splits and grouped folds.

Every split is decided by a hash of the seed and the row (or patient) content:
the test side takes exactly the quota of rows with the smallest hashes, found
with one counting pass over hash ranges and an exact rank inside a single
boundary range (no sort of the whole table), so the same seed and data give the
same split on any cluster and partitioning. Only a few counts per class and
range come back to the driver; rows never do.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators.labels import OUTCOME_LABELS_SQL
from aewatch.operators.ranks import global_index

TRAIN, TEST = "train", "test"


def trainable_check(features: DataFrame, label: str = "target") -> DataFrame:
    """One row: n_rows, n_positive, n_classes, trainable (rows and both classes)."""
    y = F.col(label)
    return features.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(y == 1).cast("long").alias("n_positive"),
        F.count_distinct(y).cast("int").alias("n_classes"),
    ).withColumn("trainable", (F.col("n_rows") > 0) & (F.col("n_classes") >= 2))


def class_weight(train: DataFrame, label: str = "target") -> DataFrame:
    """One row: n_negative, n_positive, positive_weight (negatives per positive, else 1)."""
    y = F.col(label)
    counts = train.agg(F.count_if(y == 0).cast("long").alias("n_negative"),
                       F.count_if(y == 1).cast("long").alias("n_positive"))
    return counts.withColumn(
        "positive_weight",
        F.when(F.col("n_positive") > 0, F.col("n_negative") / F.col("n_positive"))
        .otherwise(F.lit(1.0)).cast("double"))


def _row_hash(df: DataFrame, seed: int):
    """A 64-bit hash of the seed and every column of the row."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def _quotas(counts: dict, share: Fraction) -> dict:
    """Test rows per class: sum is ceil(share * total), each within 1 of share * count."""
    total = sum(counts.values())
    target = math.ceil(share * total)
    base = {k: math.floor(share * n) for k, n in counts.items()}
    rest = sorted(counts, key=lambda k: (-(share * counts[k] - base[k]), str(k)))
    for k in rest[: target - sum(base.values())]:
        base[k] += 1
    return base


_BUCKET_BITS = 16


def _lowest_by_hash(df: DataFrame, hash_col: str, groups: list[str], quotas: dict,
                    ties: list[str]) -> DataFrame:
    """``df`` plus ``_pick``: true for the ``quotas[g]`` rows of each group with the
    smallest (hash, ties), exactly, without sorting the table.

    The top bits of the hash cut each group into 2^16 hash ranges. One
    aggregation counts rows per (group, range); a running sum over those counts
    (a table of at most groups x 2^16 rows) finds the range where each group's
    quota is reached. Rows below it are picked, rows above it are not, and only
    the rows of that one boundary range per group are ranked exactly.
    """
    bucket = F.shiftright(F.col(hash_col), 64 - _BUCKET_BITS) + F.lit(1 << (_BUCKET_BITS - 1))
    tagged = df.withColumn("_bkt", bucket)
    counts = tagged.groupBy(*groups, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    running = counts.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*groups).orderBy("_bkt")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    quota = F.lit(0)
    for key, q in quotas.items():
        hit = F.lit(True)
        for g, v in zip(groups, key if isinstance(key, tuple) else (key,)):
            hit = hit & (F.col(g).isNull() if v is None else (F.col(g) == F.lit(v)))
        quota = F.when(hit, F.lit(q)).otherwise(quota)
    bounds = (running.withColumn("_quota", quota)
              .where((F.col("_before") < F.col("_quota"))
                     & (F.col("_before") + F.col("_n") >= F.col("_quota")))
              .select(*groups, F.col("_bkt").alias("_edge"), "_before", "_quota"))
    edges = {tuple(r[g] for g in groups): (r["_edge"], r["_before"], r["_quota"])
             for r in bounds.collect()}
    edge = F.lit(-1).cast("long")
    need = F.lit(0).cast("long")
    for key, (b, before, q) in edges.items():
        hit = F.lit(True)
        for g, v in zip(groups, key):
            hit = hit & (F.col(g).isNull() if v is None else (F.col(g) == F.lit(v)))
        edge = F.when(hit, F.lit(b)).otherwise(edge)
        need = F.when(hit, F.lit(q - before)).otherwise(need)
    tagged = tagged.withColumn("_edge", edge).withColumn("_need", need)
    at_edge = F.col("_bkt") == F.col("_edge")
    rank = F.row_number().over(Window.partitionBy(*groups, "_bkt")
                               .orderBy(F.col(hash_col), *[F.col(c) for c in ties]))
    # Only boundary-range rows need the rank; others are decided by their range.
    edge_rows = tagged.where(at_edge).withColumn("_pick", rank <= F.col("_need"))
    rest = tagged.where(~at_edge).withColumn("_pick", F.col("_bkt") < F.col("_edge"))
    return edge_rows.unionByName(rest).drop("_bkt", "_edge", "_need")


def stratified_split(features: DataFrame, cfg: AEConfig = DEFAULT_CONFIG,
                     label: str = "target") -> DataFrame:
    """Every row with ``split`` 'train' or 'test', an exact seeded share per class."""
    share = Fraction(str(cfg.test_share))
    counts = {r[0]: r[1] for r in features.groupBy(label).count().collect()}
    quotas = _quotas(counts, share)
    hashed = features.withColumn("_h", _row_hash(features, cfg.seed))
    ties = [c for c in ("note_id", "patient_id") if c in features.columns]
    picked = _lowest_by_hash(hashed, "_h", [label], quotas, ties)
    return picked.withColumn("split", F.when(F.col("_pick"), TEST).otherwise(TRAIN)) \
        .drop("_h", "_pick")


def patient_split(features: DataFrame, cfg: AEConfig = DEFAULT_CONFIG,
                  key: str = "patient_id") -> DataFrame:
    """Every row with ``split``; whole patients go to one side, a seeded share to test."""
    share = Fraction(str(cfg.test_share))
    patients = features.select(key).distinct().withColumn("_all", F.lit(1))
    n = patients.count()
    n_test = math.floor(share * n + Fraction(1, 2))
    hashed = patients.withColumn("_h", F.xxhash64(F.lit(cfg.seed), F.col(key)))
    picked = _lowest_by_hash(hashed, "_h", ["_all"], {1: n_test}, [key])
    sides = picked.select(key, F.when(F.col("_pick"), TEST).otherwise(TRAIN).alias("split"))
    return features.join(sides, on=key, how="left")


def group_folds(train: DataFrame, cfg: AEConfig = DEFAULT_CONFIG, key: str = "patient_id",
                label: str = "target") -> DataFrame:
    """(patient_id, fold): patients dealt to folds in snake order of their positives.

    Patients are ranked by (positives desc, rows desc, id) and dealt 0, 1, ..,
    k-1, k-1, .., 0, 0, 1, ..; so folds get similar numbers of positive-heavy
    and large patients, and every fold is non-empty when there are k or more
    patients. One aggregation per patient, then an exact global rank.
    """
    k = cfg.n_folds
    per_patient = train.groupBy(key).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count(F.lit(1)).alias("_rows"))
    ranked = global_index(per_patient, [F.col("_pos").desc(), F.col("_rows").desc(),
                                        F.col(key).asc()], name="_idx")
    r = F.col("_idx") % (2 * k)
    fold = F.when(r < k, r).otherwise(2 * k - 1 - r)
    return ranked.select(key, fold.cast("int").alias("fold"))


# Reference statements in DuckDB SQL over the raw tables. The feature table has
# one row per labelled note with target = the label, so both follow from the
# labels alone.
TRAINABLE_CHECK_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE severe_ae_in_period = 1) AS n_positive,
       count(DISTINCT severe_ae_in_period)::INTEGER AS n_classes,
       count(*) > 0 AND count(DISTINCT severe_ae_in_period) >= 2 AS trainable
FROM ({OUTCOME_LABELS_SQL})
"""

CLASS_WEIGHT_SQL = f"""
SELECT count(*) FILTER (WHERE severe_ae_in_period = 0) AS n_negative,
       count(*) FILTER (WHERE severe_ae_in_period = 1) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE severe_ae_in_period = 1) > 0
            THEN (count(*) FILTER (WHERE severe_ae_in_period = 0))::DOUBLE
                 / count(*) FILTER (WHERE severe_ae_in_period = 1)
            ELSE 1.0 END AS positive_weight
FROM ({OUTCOME_LABELS_SQL})
"""
