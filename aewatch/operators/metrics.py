"""Binary classification metrics over any (label, score) table.

All curves derive from one table: per distinct score ``v``, the positives and
negatives scoring exactly ``v`` and the running totals ``tp(v)``, ``fp(v)`` of
rows scoring ``>= v``. Rows collapse to distinct scores with a partial
aggregation, and the running totals come from :func:`global_index`-style
ranges, never from a single-task window. Class totals are two numbers read
back to the driver from that table, so the scored rows are evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.operators.ranks import global_index


def standin_score(features: DataFrame) -> DataFrame:
    """(y, s) of feature rows with a deterministic stand-in score.

    ``s = (1 + n_severe_ae_lw) / (2 + n_ae_mentions_lw)``, which has many ties
    and lets the metrics be checked without a trained model.
    """
    return features.select(
        F.col("target").cast("int").alias("y"),
        ((F.lit(1.0) + F.col("n_severe_ae_lw")) / (F.lit(2.0) + F.col("n_ae_mentions_lw")))
        .cast("double").alias("s"))


def _predicted(s: Column, cut: float = 0.5) -> Column:
    return (s > F.lit(cut)).cast("int")


def confusion_matrix(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """One row: tn, fp, fn, tp at ``s > cut``."""
    y, p = F.col("y"), _predicted(F.col("s"), cut)

    def n(cond):
        return F.count_if(cond).cast("long")

    return scored.agg(n((y == 0) & (p == 0)).alias("tn"), n((y == 0) & (p == 1)).alias("fp"),
                      n((y == 1) & (p == 0)).alias("fn"), n((y == 1) & (p == 1)).alias("tp"))


def classification_report(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """Precision, recall, F1, support per class plus accuracy, macro and weighted means."""
    cm = confusion_matrix(scored, cut)
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    def f1(p, r):
        return ratio(2 * p * r, p + r)

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    def row(label, precision, recall, f1_value, support):
        return F.struct(F.lit(label).alias("row_label"),
                        precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"),
                        f1_value.cast("double").alias("f1"), support.alias("support"))

    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", F.lit(None), F.lit(None), ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, total),
        row("weighted avg", ratio(p0 * s0 + p1 * s1, total), ratio(r0 * s0 + r1 * s1, total),
            ratio(f1(p0, r0) * s0 + f1(p1, r1) * s1, total), total),
    )
    return cm.select(F.inline(rows)).select(
        "row_label", "precision", "recall", "f1", F.col("support").cast("long"))


def class_totals(table: DataFrame) -> tuple[int, int]:
    """(positives, negatives) of a :func:`score_table`."""
    row = table.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return int(row["p"] or 0), int(row["n"] or 0)


def score_table(scored: DataFrame) -> DataFrame:
    """Per distinct score, descending: idx, s, pos, neg, tp (>= s), fp (>= s)."""
    per_score = scored.groupBy("s").agg(F.count_if(F.col("y") == 1).cast("long").alias("pos"),
                                        F.count_if(F.col("y") == 0).cast("long").alias("neg"))
    indexed = global_index(per_score, [F.col("s").desc()])
    # Running totals: per-range sums plus earlier ranges, as in global_index.
    return _running_sums(indexed, ["pos", "neg"], {"pos": "tp", "neg": "fp"})


# Rows per range of the running sums: one task adds at most this many rows.
_RANGE_ROWS = 1 << 20


def _running_sums(indexed: DataFrame, cols: list[str], names: dict[str, str]) -> DataFrame:
    """Inclusive running sums of ``cols`` along ``idx`` (0..n-1), range by range."""
    width = F.lit(_RANGE_ROWS)
    ranged = indexed.withColumn("_b", F.floor(F.col("idx") / width).cast("long"))
    per_b = ranged.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    offs = per_b.select("_b", *[F.coalesce(F.sum(f"_t_{c}").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias(f"_o_{c}") for c in cols])
    w = Window.partitionBy("_b").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(offs), on="_b")
            .select(*indexed.columns,
                    *[(F.sum(c).over(w) + F.col(f"_o_{c}")).cast("long").alias(names[c])
                      for c in cols]))


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points (point_no, threshold, fpr, tpr) with collinear points dropped."""
    table = score_table(scored)
    P, N = class_totals(table)
    # The step to a point is its own (neg, pos). A point between two equal steps is collinear.
    following = table.select((F.col("idx") - 1).alias("idx"), F.col("pos").alias("pos_next"),
                             F.col("neg").alias("neg_next"))
    collinear = ((F.col("idx") > 0) & F.col("pos_next").eqNullSafe(F.col("pos"))
                 & F.col("neg_next").eqNullSafe(F.col("neg")))
    kept = table.join(following, on="idx", how="left").where(~collinear).select("idx", "s", "tp", "fp")
    numbered = global_index(kept, [F.col("idx").asc()], name="k")

    def rate(c, total):
        return (c / F.lit(float(total))) if total > 0 else F.lit(None).cast("double")

    points = numbered.select((F.col("k") + 1).cast("int").alias("point_no"),
                             F.col("s").cast("double").alias("threshold"),
                             rate(F.col("fp"), N).alias("fpr"), rate(F.col("tp"), P).alias("tpr"))
    origin = scored.sparkSession.createDataFrame(
        [(0, None, 0.0 if N > 0 else None, 0.0 if P > 0 else None)],
        "point_no int, threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count one half); NULL without both classes."""
    table = score_table(scored)
    P, N = class_totals(table)
    if P == 0 or N == 0:
        return scored.sparkSession.createDataFrame([(None,)], "roc_auc double")
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    return table.agg((area / F.lit(float(P) * float(N))).cast("double").alias("roc_auc"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision-recall points up to full recall, plus (recall 0, precision 1)."""
    table = score_table(scored)
    P, _ = class_totals(table)
    # Keep thresholds from the top down to the first reaching full recall.
    kept = table.where((F.col("idx") == 0) | (F.col("tp") - F.col("pos") < F.lit(P)))
    numbered = global_index(kept, [F.col("s").asc()], name="k")
    recall = (F.col("tp") / F.lit(float(P))) if P > 0 else F.lit(None).cast("double")
    points = numbered.select(
        F.col("k").cast("int").alias("point_no"), F.col("s").cast("double").alias("threshold"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp"))
                                .cast("double")), F.lit(0.0)).alias("precision"),
        recall.alias("recall"))
    n_kept = kept.count()
    end = scored.sparkSession.createDataFrame(
        [(n_kept, None, 1.0, 0.0)], "point_no int, threshold double, precision double, "
                                    "recall double")
    return points.unionByName(end)


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-sum average precision; NULL when there are no positives."""
    table = score_table(scored)
    P, _ = class_totals(table)
    if P == 0:
        return scored.sparkSession.createDataFrame([(None,)], "average_precision double")
    term = (F.col("pos") / F.lit(float(P))) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return table.agg(F.coalesce(F.sum(term), F.lit(0.0)).cast("double")
                     .alias("average_precision"))


def ranking_metrics_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, roc_auc, average_precision) of the rows (y, s) of each group; null where undefined."""
    per_score = scored.groupBy(*keys, "s").agg(F.count_if(F.col("y") == 1).cast("long").alias("pos"),
                                               F.count_if(F.col("y") == 0).cast("long").alias("neg"))
    indexed = global_index(per_score, [*map(F.col, keys), F.col("s").desc()])
    table = _running_sums(indexed, ["pos", "neg"], {"pos": "tp", "neg": "fp"})
    # The running totals go through all groups; each starts from what the earlier ones hold.
    starts = table.groupBy(*keys).agg(F.min(F.col("tp") - F.col("pos")).alias("tp0"),
                                      F.min(F.col("fp") - F.col("neg")).alias("fp0"),
                                      F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    tp, fp = F.col("tp") - F.col("tp0"), F.col("fp") - F.col("fp0")
    precision = F.try_divide(F.col("pos") * tp, F.col("p") * (tp + fp))
    area = F.try_divide(F.col("neg") * (tp - F.col("pos") / 2), F.col("p").cast("double") * F.col("n"))
    return table.join(F.broadcast(starts), keys).groupBy(*keys).agg(
        F.sum(area).cast("double").alias("roc_auc"), F.sum(precision).cast("double").alias("average_precision"))


def average_precision_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, average_precision) of the rows (y, s) of each group; 0 without positives."""
    return ranking_metrics_by(scored, keys).select(
        *keys, F.coalesce("average_precision", F.lit(0.0)).alias("average_precision"))


def brier_score(scored: DataFrame) -> DataFrame:
    """Mean of (s - y)^2."""
    return scored.agg(F.avg(F.pow(F.col("s") - F.col("y"), 2)).cast("double")
                      .alias("brier_score"))


def calibration_curve(scored: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean score and positive rate per equal-width, right-closed score bin."""
    k = cfg.calibration_bins
    edges = [F.when(F.col("s") > F.lit(i / k), 1).otherwise(0) for i in range(1, k)]
    bin_col = sum(edges[1:], edges[0]) if edges else F.lit(0)
    return (scored.withColumn("bin", bin_col.cast("int")).groupBy("bin")
            .agg(F.avg("s").cast("double").alias("mean_predicted"),
                 F.avg(F.col("y").cast("double")).alias("fraction_positive"),
                 F.count(F.lit(1)).cast("long").alias("n")))
