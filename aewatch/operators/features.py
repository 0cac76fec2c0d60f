"""Point-in-time patient features for every labelled note.

Plan:

1. Mentions are pre-aggregated to one history row per (patient, instant)
   (partial aggregation before the shuffle), and note instants join them as
   history of ``last note`` times.
2. Each distinct (patient, note instant) ``t`` asks three as-of totals of that
   history: strictly before ``t``, before ``t - recent``, before ``t -
   lookback`` (:func:`aewatch.operators.asof.asof_totals`). Window counts are
   differences of totals; the highest grade in a window is the largest grade
   whose count in the window is positive.
3. Instant features are joined back to the note rows on (patient, instant);
   the note gap needs the rank of a row among rows of the same instant.
4. Baseline columns join on patient_id (broadcast or skew-split by AQE).

No value depends on anything at or after the note's own instant except the
target, and results do not depend on input order or partitioning.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aewatch.config import DAY_US, DEFAULT_CONFIG, AEConfig
from aewatch.functions.columns import floored_days, micros, risk_proxy
from aewatch.operators.asof import asof_totals, plan_slice_width
from aewatch.operators.labels import OUTCOME_LABELS_SQL
from aewatch.sources.loaders import NOTES_SQL, PATIENTS_SQL

BASELINE_COLUMNS = ("age", "baseline_risk_score", "cancer_type", "n_drugs_regimen")
WINDOW_COLUMNS = (
    "n_ae_mentions_lw", "n_severe_ae_lw", "max_severity_lw",
    "n_ae_mentions_rw", "n_severe_ae_rw", "max_severity_rw", "ratio_severe_ae_rw",
    "days_since_last_note", "days_since_last_ae", "days_since_last_severe_ae",
    "severity_increased_recently",
)


def drug_flag_name(drug: str) -> str:
    return f"has_{drug}"


def concept_count_name(concept: str) -> str:
    return "count_" + re.sub(r"[^0-9A-Za-z]", "", concept) + "_rw"


def high_grade_name(cfg: AEConfig) -> str:
    return f"count_grade{cfg.high_grade}plus_ae_lw"


def feature_columns(cfg: AEConfig = DEFAULT_CONFIG) -> list[str]:
    """Column order of the feature matrix."""
    return ["note_id", "patient_id", "target", *BASELINE_COLUMNS,
            *[drug_flag_name(d) for d in cfg.drugs], *WINDOW_COLUMNS,
            concept_count_name(cfg.tracked_concept), high_grade_name(cfg)]


def model_input_columns(cfg: AEConfig = DEFAULT_CONFIG) -> list[str]:
    return feature_columns(cfg)[3:]


def numeric_feature_columns(cfg: AEConfig = DEFAULT_CONFIG) -> list[str]:
    return [c for c in model_input_columns(cfg) if c != "cancer_type"]


# --- baseline -------------------------------------------------------------

def regimen_features(patients: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per patient: regimen size (repeats and empty names count) and exact drug flags."""
    reg = F.col("treatment_regimen")
    return patients.select(
        "patient_id", F.size(reg).cast("int").alias("n_drugs_regimen"),
        *[F.array_contains(reg, d).cast("int").alias(drug_flag_name(d)) for d in cfg.drugs])


def risk_proxy_table(patients: DataFrame) -> DataFrame:
    """Per patient: the age-based prior risk proxy."""
    return patients.select("patient_id", risk_proxy(F.col("age")).alias("risk_proxy"))


def _baseline_values(patients: DataFrame, cfg: AEConfig) -> DataFrame:
    reg = F.col("treatment_regimen")
    return patients.select(
        "patient_id", F.lit(True).alias("_known"), "age",
        F.coalesce(F.col("baseline_risk_score"), F.lit(0.0)).alias("baseline_risk_score"),
        F.coalesce(F.col("cancer_type"), F.lit("Unknown")).alias("cancer_type"),
        F.size(reg).cast("int").alias("n_drugs_regimen"),
        *[F.array_contains(reg, d).cast("int").alias(drug_flag_name(d)) for d in cfg.drugs])


def _baseline_defaults(cfg: AEConfig) -> list[Column]:
    known = F.col("_known").isNotNull()
    cols = [
        F.when(known, F.col("age")).otherwise(F.lit(-1.0)).alias("age"),
        F.when(known, F.col("baseline_risk_score")).otherwise(F.lit(-1.0))
        .alias("baseline_risk_score"),
        F.when(known, F.col("cancer_type")).otherwise(F.lit("Unknown")).alias("cancer_type"),
        F.when(known, F.col("n_drugs_regimen")).otherwise(F.lit(0)).cast("int")
        .alias("n_drugs_regimen"),
    ]
    cols += [F.when(known, F.col(drug_flag_name(d))).otherwise(F.lit(0)).cast("int")
             .alias(drug_flag_name(d)) for d in cfg.drugs]
    return cols


def baseline_join(labelled: DataFrame, patients: DataFrame,
                  cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each note row with its patient's baseline; defaults for unknown patients."""
    joined = labelled.select("note_id", "patient_id").join(
        _baseline_values(patients, cfg), on="patient_id", how="left")
    return joined.select("note_id", "patient_id", *_baseline_defaults(cfg))


# --- history --------------------------------------------------------------

def _sum_measures(cfg: AEConfig) -> list[str]:
    return ["n_ae", "n_sev", "n_high", "n_concept", "n_all",
            *[f"n_grade_{g}" for g in cfg.grades]]


_MAX_MEASURES = ("last_ae", "last_sev", "last_note")


def mention_history(mentions: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mentions pre-aggregated to one row per (patient_id, us)."""
    is_ae = F.col("entity_type") == "AE"
    grade = F.col("severity_grade")

    def count_if(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    us = F.col("us")
    return (mentions.select("patient_id", micros(F.col("timestamp")).alias("us"),
                            "entity_type", "entity_text", "severity_grade")
            .groupBy("patient_id", "us").agg(
                count_if(is_ae).alias("n_ae"),
                count_if(is_ae & (grade >= cfg.severe_grade)).alias("n_sev"),
                count_if(is_ae & (grade >= cfg.high_grade)).alias("n_high"),
                count_if(is_ae & (F.col("entity_text") == cfg.tracked_concept)).alias("n_concept"),
                F.count(F.lit(1)).cast("long").alias("n_all"),
                *[count_if(is_ae & (grade == g)).alias(f"n_grade_{g}") for g in cfg.grades],
                F.max(F.when(is_ae, us)).alias("last_ae"),
                F.max(F.when(is_ae & (grade >= cfg.severe_grade), us)).alias("last_sev"),
                F.lit(None).cast("long").alias("last_note")))


def _timeline_history(instants: DataFrame, mentions: DataFrame, cfg: AEConfig) -> DataFrame:
    hist = mention_history(mentions, cfg)
    sums = _sum_measures(cfg)
    notes_hist = instants.select(
        "patient_id", "us", *[F.lit(0).cast("long").alias(m) for m in sums],
        F.lit(None).cast("long").alias("last_ae"), F.lit(None).cast("long").alias("last_sev"),
        F.col("us").alias("last_note"))
    return hist.unionByName(notes_hist)


def _max_grade(diff) -> Column:
    """Highest grade with a positive count in a window, 0 if none."""
    def __(cfg):
        parts = [F.when(diff(f"n_grade_{g}") > 0, F.lit(g)) for g in cfg.grades]
        return F.coalesce(F.greatest(*parts) if len(parts) > 1 else parts[0], F.lit(0)).cast("int")
    return __


def instant_features(notes: DataFrame, mentions: DataFrame, cfg: AEConfig = DEFAULT_CONFIG,
                     compat: bool = False) -> DataFrame:
    """Window features per distinct (patient_id, us) note instant."""
    instants = notes.select("patient_id", micros(F.col("timestamp")).alias("us")).distinct()
    history = _timeline_history(instants, mentions, cfg)
    lw, rw = cfg.lookback_days * DAY_US, cfg.recent_days * DAY_US
    probes = None
    for name, offset in (("p0", 0), ("prw", rw), ("plw", lw)):
        p = instants.select("patient_id", (F.col("us") - F.lit(offset + 1)).alias("us"),
                            F.col("us").alias("owner_us"), F.lit(name).alias("probe"))
        probes = p if probes is None else probes.unionByName(p)
    sums = _sum_measures(cfg)
    measures = {**{m: "sum" for m in sums}, **{m: "max" for m in _MAX_MEASURES}}
    totals = asof_totals(history, probes, ["patient_id"], measures, cfg.slice_days * DAY_US,
                         target_rows=cfg.slice_target_rows)

    aggs = []
    for m in sums:
        for name in ("p0", "prw", "plw"):
            aggs.append(F.sum(F.when(F.col("probe") == name, F.col(m))).alias(f"{m}_{name}"))
    for m in _MAX_MEASURES:
        aggs.append(F.max(F.when(F.col("probe") == "p0", F.col(m))).alias(m))
    per_instant = totals.groupBy("patient_id", F.col("owner_us").alias("us")).agg(*aggs)

    def lw_(m):
        return F.col(f"{m}_p0") - F.col(f"{m}_plw")

    def rw_(m):
        return F.col(f"{m}_p0") - F.col(f"{m}_prw")

    def older_(m):
        return F.col(f"{m}_prw") - F.col(f"{m}_plw")

    us = F.col("us")
    max_lw, max_rw, max_old = _max_grade(lw_)(cfg), _max_grade(rw_)(cfg), _max_grade(older_)(cfg)
    since = (lambda c: F.when(c.isNotNull(), floored_days(us, c)).otherwise(F.lit(-1)).cast("long"))
    cols = [
        "patient_id", "us",
        lw_("n_ae").alias("n_ae_mentions_lw"), lw_("n_sev").alias("n_severe_ae_lw"),
        max_lw.alias("max_severity_lw"),
        rw_("n_ae").alias("n_ae_mentions_rw"), rw_("n_sev").alias("n_severe_ae_rw"),
        max_rw.alias("max_severity_rw"),
        F.coalesce(F.try_divide(rw_("n_sev").cast("double"), rw_("n_ae").cast("double")),
                   F.lit(0.0)).alias("ratio_severe_ae_rw"),
        F.col("last_note").alias("prev_note_us"),
        since(F.col("last_ae")).alias("days_since_last_ae"),
        since(F.col("last_sev")).alias("days_since_last_severe_ae"),
        (max_rw > max_old).cast("int").alias("severity_increased_recently"),
        rw_("n_concept").alias(concept_count_name(cfg.tracked_concept)),
        lw_("n_high").alias(high_grade_name(cfg)),
    ]
    out = per_instant.select(*cols)
    if compat:
        out = _compat(out, per_instant, mentions, cfg, rw_)
    return out


def _compat(out: DataFrame, per_instant: DataFrame, mentions: DataFrame, cfg: AEConfig,
            rw_) -> DataFrame:
    """Literal variants: last AE over all time, and the gated grade-4+ count."""
    hist = mention_history(mentions, cfg)
    latest = hist.groupBy("patient_id").agg(F.max("last_ae").alias("_all_ae"),
                                            F.max("last_sev").alias("_all_sev"))
    gate = per_instant.select("patient_id", "us", rw_("n_all").alias("_n_all_rw"))
    us = F.col("us")

    def before_or_minus(c):
        return F.when(c.isNotNull() & (c < us), floored_days(us, c)).otherwise(
            F.lit(-1)).cast("long")

    high = high_grade_name(cfg)
    return (out.join(latest, on="patient_id", how="left").join(gate, on=["patient_id", "us"])
            .withColumn("days_since_last_ae", before_or_minus(F.col("_all_ae")))
            .withColumn("days_since_last_severe_ae", before_or_minus(F.col("_all_sev")))
            .withColumn(high, F.when(F.col("_n_all_rw") > 0, F.col(high)).otherwise(F.lit(0))
                        .cast("long"))
            .drop("_all_ae", "_all_sev", "_n_all_rw"))


def note_window_features(labelled: DataFrame, mentions: DataFrame,
                         cfg: AEConfig = DEFAULT_CONFIG, compat: bool = False) -> DataFrame:
    """Labelled note rows with all window features and the note gap."""
    inst = instant_features(labelled, mentions, cfg, compat)
    rows = labelled.select("note_id", "patient_id", "timestamp",
                           F.col("severe_ae_in_period").alias("target"),
                           micros(F.col("timestamp")).alias("us"))
    joined = rows.join(inst, on=["patient_id", "us"], how="left")
    rank = F.row_number().over(Window.partitionBy("patient_id", "us").orderBy("note_id"))
    gap = (F.when(rank > 1, F.lit(0))
           .when(F.col("prev_note_us").isNotNull(), floored_days(F.col("us"), F.col("prev_note_us")))
           .otherwise(F.lit(-1)).cast("long"))
    return joined.withColumn("days_since_last_note", gap).drop("prev_note_us")


def window_columns(win: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`note_window_features` rows with the defaults and types of the feature matrix."""
    return _fill(win, cfg, names=[c for c in feature_columns(cfg) if c in win.columns])


def _fill(df: DataFrame, cfg: AEConfig, extra: tuple[str, ...] = (),
          names: list[str] | None = None) -> DataFrame:
    types = {
        "n_ae_mentions_lw": "long", "n_severe_ae_lw": "long", "max_severity_lw": "int",
        "n_ae_mentions_rw": "long", "n_severe_ae_rw": "long", "max_severity_rw": "int",
        "ratio_severe_ae_rw": "double", "days_since_last_note": "long",
        "days_since_last_ae": "long", "days_since_last_severe_ae": "long",
        "severity_increased_recently": "int", concept_count_name(cfg.tracked_concept): "long",
        high_grade_name(cfg): "long",
    }
    minus_one = {"days_since_last_note", "days_since_last_ae", "days_since_last_severe_ae"}
    cols = []
    for c in names or feature_columns(cfg):
        if c in types:
            default = F.lit(-1) if c in minus_one else F.lit(0)
            cols.append(F.coalesce(F.col(c), default).cast(types[c]).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, *extra)


def feature_matrix(labelled: DataFrame, mentions: DataFrame, patients: DataFrame,
                   cfg: AEConfig = DEFAULT_CONFIG, compat: bool = False,
                   keep_timestamp: bool = False) -> DataFrame:
    """The 26-column point-in-time feature row of every labelled note.

    With ``keep_timestamp`` the note's timestamp follows as a 27th column.
    """
    win = note_window_features(labelled, mentions, cfg, compat)
    joined = win.join(_baseline_values(patients, cfg), on="patient_id", how="left")
    extra = ("timestamp",) if keep_timestamp else ()
    return _fill(joined.select(*win.columns, *_baseline_defaults(cfg)), cfg, extra)


def feature_drift(timed_features: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per calendar month of the note and numeric feature: rows, mean and non-zero share.

    Input: :func:`feature_matrix` with ``keep_timestamp``. The table is unpivoted
    to (month, feature, value) and aggregated with partial aggregation, so a
    month or patient holding many notes costs no single task more than its
    share of the input.
    """
    numeric = [c for c in model_input_columns(cfg) if c != "cancer_type"]
    long = timed_features.select(
        F.date_trunc("month", F.col("timestamp")).cast("date").alias("month"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
    ).unpivot(["month"], numeric, "feature", "value")
    return long.groupBy("month", "feature").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.avg("value").cast("double").alias("mean_value"),
        F.avg((F.col("value") != 0).cast("double")).alias("share_nonzero"))


def _no_mentions(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "patient_id string, timestamp timestamp, entity_type string, entity_text string, "
            "severity_grade int")


def note_gaps(labelled: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """(note_id, patient_id, days_since_last_note) of every labelled note row.

    The same plan as the feature matrix's gap column, without the text history,
    so no extraction runs for it.
    """
    win = note_window_features(labelled, _no_mentions(labelled.sparkSession), cfg)
    return win.select("note_id", "patient_id", "days_since_last_note")


def baseline_only_features(labelled: DataFrame, patients: DataFrame,
                           cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feature rows of notes of known patients without text features."""
    win = note_window_features(labelled, _no_mentions(labelled.sparkSession), cfg)
    joined = win.join(_baseline_values(patients, cfg), on="patient_id", how="inner")
    zero_cols = {"days_since_last_ae": -1, "days_since_last_severe_ae": -1}
    base = joined.select(*win.columns, *_baseline_defaults(cfg))
    for c in WINDOW_COLUMNS + (concept_count_name(cfg.tracked_concept), high_grade_name(cfg)):
        if c == "days_since_last_note":
            continue
        base = base.withColumn(c, F.lit(zero_cols.get(c, 0)))
    return _fill(base, cfg)


def note_history(labelled: DataFrame, mentions: DataFrame,
                 cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every (note, earlier AE mention of its patient within the look-back) pair.

    A bounded range join: a mention at ``m`` is copied to the time slices of
    the notes that can see it (``m < t <= m + lookback``), notes sit in their
    own slice, and the equi-join on (patient, slice) is filtered to the exact
    frame. Slices split hot patients; the copy factor is about
    ``1 + lookback / slice``.
    """
    lw, rw = cfg.lookback_days * DAY_US, cfg.recent_days * DAY_US
    instants = [t.select("patient_id", micros(F.col("timestamp")).alias("us")) for t in (labelled, mentions)]
    slice_us = plan_slice_width(instants, ["patient_id"], cfg.slice_days * DAY_US, cfg.slice_target_rows)
    m = (mentions.where(F.col("entity_type") == "AE")
         .select("patient_id", F.col("note_id").alias("mention_note_id"),
                 F.col("timestamp").alias("mention_timestamp"), "entity_text", "severity_grade",
                 micros(F.col("timestamp")).alias("m_us")))
    m = m.withColumn("_slice", F.explode(F.sequence(
        F.floor(F.col("m_us") / slice_us).cast("long"),
        F.floor((F.col("m_us") + F.lit(lw)) / slice_us).cast("long"))))
    n = labelled.select("note_id", "patient_id", F.col("timestamp").alias("note_timestamp"),
                        micros(F.col("timestamp")).alias("t_us"))
    n = n.withColumn("_slice", F.floor(F.col("t_us") / slice_us).cast("long"))
    pairs = n.join(m, on=["patient_id", "_slice"]).where(
        (F.col("m_us") >= F.col("t_us") - F.lit(lw)) & (F.col("m_us") < F.col("t_us")))
    return pairs.select("note_id", "patient_id", "note_timestamp", "mention_note_id",
                        "mention_timestamp", "entity_text",
                        F.col("severity_grade").cast("int").alias("severity_grade"),
                        (F.col("m_us") >= F.col("t_us") - F.lit(rw)).alias("in_recent"))


# Reference statements in DuckDB SQL over the raw tables, for the baseline and
# note-gap columns with the default drug list. Tests compare the jobs with them.
RISK_PROXY_SQL = f"""
SELECT patient_id, least(greatest(age / 80.0, 0.1), 1.0) AS risk_proxy
FROM ({PATIENTS_SQL})
"""

REGIMEN_FEATURES_SQL = f"""
SELECT patient_id, len(treatment_regimen)::INTEGER AS n_drugs_regimen,
       list_contains(treatment_regimen, 'Cisplatin')::INTEGER AS has_Cisplatin,
       list_contains(treatment_regimen, 'Paclitaxel')::INTEGER AS has_Paclitaxel,
       list_contains(treatment_regimen, 'Pembrolizumab')::INTEGER AS has_Pembrolizumab,
       list_contains(treatment_regimen, 'Letrozole')::INTEGER AS has_Letrozole,
       list_contains(treatment_regimen, 'Trastuzumab')::INTEGER AS has_Trastuzumab,
       list_contains(treatment_regimen, 'Oxaliplatin')::INTEGER AS has_Oxaliplatin
FROM ({PATIENTS_SQL})
"""

BASELINE_JOIN_SQL = f"""
WITH notes AS ({NOTES_SQL}), regimen AS ({REGIMEN_FEATURES_SQL}), patients AS ({PATIENTS_SQL})
SELECT n.note_id, n.patient_id,
       CASE WHEN p.patient_id IS NULL THEN -1.0 ELSE p.age END AS age,
       CASE WHEN p.patient_id IS NULL THEN -1.0 ELSE coalesce(p.baseline_risk_score, 0.0) END
           AS baseline_risk_score,
       CASE WHEN p.patient_id IS NULL THEN 'Unknown' ELSE coalesce(p.cancer_type, 'Unknown') END
           AS cancer_type,
       coalesce(r.n_drugs_regimen, 0) AS n_drugs_regimen,
       coalesce(r.has_Cisplatin, 0) AS has_Cisplatin,
       coalesce(r.has_Paclitaxel, 0) AS has_Paclitaxel,
       coalesce(r.has_Pembrolizumab, 0) AS has_Pembrolizumab,
       coalesce(r.has_Letrozole, 0) AS has_Letrozole,
       coalesce(r.has_Trastuzumab, 0) AS has_Trastuzumab,
       coalesce(r.has_Oxaliplatin, 0) AS has_Oxaliplatin
FROM notes n
LEFT JOIN patients p ON p.patient_id = n.patient_id
LEFT JOIN regimen r ON r.patient_id = n.patient_id
"""

DAYS_SINCE_LAST_NOTE_SQL = f"""
WITH ordered AS (
    SELECT note_id, patient_id, timestamp,
           lag(timestamp) OVER (PARTITION BY patient_id ORDER BY timestamp, note_id) AS prev
    FROM ({NOTES_SQL})
)
SELECT note_id, patient_id,
       CASE WHEN prev IS NULL THEN -1
            ELSE floor((epoch_us(timestamp) - epoch_us(prev)) / 86400000000.0)::BIGINT END
           AS days_since_last_note
FROM ordered
"""

BASELINE_ONLY_FEATURES_SQL = f"""
WITH ordered AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY patient_id ORDER BY timestamp, note_id) AS prev
    FROM ({OUTCOME_LABELS_SQL})
)
SELECT o.note_id, o.patient_id, o.severe_ae_in_period AS target, p.age,
       coalesce(p.baseline_risk_score, 0.0) AS baseline_risk_score,
       coalesce(p.cancer_type, 'Unknown') AS cancer_type,
       len(p.treatment_regimen)::INTEGER AS n_drugs_regimen,
       list_contains(p.treatment_regimen, 'Cisplatin')::INTEGER AS has_Cisplatin,
       list_contains(p.treatment_regimen, 'Paclitaxel')::INTEGER AS has_Paclitaxel,
       list_contains(p.treatment_regimen, 'Pembrolizumab')::INTEGER AS has_Pembrolizumab,
       list_contains(p.treatment_regimen, 'Letrozole')::INTEGER AS has_Letrozole,
       list_contains(p.treatment_regimen, 'Trastuzumab')::INTEGER AS has_Trastuzumab,
       list_contains(p.treatment_regimen, 'Oxaliplatin')::INTEGER AS has_Oxaliplatin,
       0::BIGINT AS n_ae_mentions_lw, 0::BIGINT AS n_severe_ae_lw, 0 AS max_severity_lw,
       0::BIGINT AS n_ae_mentions_rw, 0::BIGINT AS n_severe_ae_rw, 0 AS max_severity_rw,
       0.0::DOUBLE AS ratio_severe_ae_rw,
       CASE WHEN o.prev IS NULL THEN -1
            ELSE floor((epoch_us(o.timestamp) - epoch_us(o.prev)) / 86400000000.0)::BIGINT END
           AS days_since_last_note,
       -1::BIGINT AS days_since_last_ae, -1::BIGINT AS days_since_last_severe_ae,
       0 AS severity_increased_recently, 0::BIGINT AS count_NauseaVomiting_rw,
       0::BIGINT AS count_grade4plus_ae_lw
FROM ordered o JOIN ({PATIENTS_SQL}) p ON p.patient_id = o.patient_id
"""
