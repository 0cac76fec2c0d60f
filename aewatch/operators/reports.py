"""Report tables behind the review charts, and dataset summaries.

Top-k reports aggregate first (partial aggregation before the shuffle) and
then take an ordered limit, which Spark plans as a TakeOrderedAndProject over
the small aggregate. Lists pulled to the driver are bounded by configuration
(top drugs, top concepts), never by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aewatch.config import DAY_US, DEFAULT_CONFIG, AEConfig
from aewatch.functions.columns import micros
from aewatch.operators.asof import asof_totals
from aewatch.operators.labels import OUTCOME_LABELS_SQL
from aewatch.operators.text import graded_mentions


def _ranked_top(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def ae_frequency(mentions: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top concepts by affirmed AE mentions: (entity_text, n_mentions, rank)."""
    counts = (mentions.where(F.col("entity_type") == "AE").groupBy("entity_text")
              .agg(F.count(F.lit(1)).cast("long").alias("n_mentions")))
    return _ranked_top(counts, "entity_text", "n_mentions", cfg.top_ae)


def severity_distribution(mentions: DataFrame) -> DataFrame:
    """AE mentions per linked grade."""
    return (graded_mentions(mentions).groupBy(F.col("severity_grade").cast("int")
                                              .alias("severity_grade"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_mentions")))


def note_concepts(mentions: DataFrame) -> DataFrame:
    """Distinct (note_id, entity_type, entity_text)."""
    return mentions.select("note_id", "entity_type", "entity_text").distinct()


def drug_ae_pairs(mentions: DataFrame) -> DataFrame:
    """(note_id, drug, ae) for drugs and AE concepts found in the same note."""
    concepts = note_concepts(mentions)
    drugs = concepts.where(F.col("entity_type") == "DRUG").select(
        "note_id", F.col("entity_text").alias("drug"))
    aes = concepts.where(F.col("entity_type") == "AE").select(
        "note_id", F.col("entity_text").alias("ae"))
    return drugs.join(aes, on="note_id")


def drug_ae_signals(notes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Disproportionate reporting of each drug and concept found in the same note.

    A report is a distinct note. The four counts part all reports by whether they have the
    drug and the concept; ``ror`` is the reporting odds ratio with its 95 % limits, null
    where a count is 0.
    """
    concepts, pairs = note_concepts(mentions), drug_ae_pairs(mentions)
    total = notes.select(F.count_distinct("note_id")).first()[0]
    counts = concepts.groupBy("entity_type", "entity_text").count()
    of = lambda kind, name: counts.where(F.col("entity_type") == kind).select(
        F.col("entity_text").alias(name), F.col("count").alias(f"n_{name}"))
    both = F.col("n_both")
    rows = (pairs.groupBy("drug", "ae").agg(F.count("*").alias("n_both"))
            .join(of("DRUG", "drug"), "drug").join(of("AE", "ae"), "ae")
            .select("drug", "ae", both, (F.col("n_drug") - both).alias("n_drug_only"),
                    (F.col("n_ae") - both).alias("n_ae_only"),
                    (F.lit(total) - F.col("n_drug") - F.col("n_ae") + both).alias("n_neither")))
    cells = [F.col(c).cast("double") for c in ("n_both", "n_drug_only", "n_ae_only", "n_neither")]
    filled = F.least(*cells) > 0
    ratio = F.try_divide(cells[0] * cells[3], cells[1] * cells[2])
    spread = F.sqrt(sum((F.try_divide(F.lit(1.0), c) for c in cells), F.lit(0.0)))
    return rows.select("*", F.when(filled, ratio).alias("ror"),
                       F.when(filled, ratio * F.exp(-1.96 * spread)).alias("ror_low"),
                       F.when(filled, ratio * F.exp(1.96 * spread)).alias("ror_high"))


def regimen_event_rates(patients: DataFrame, events: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per configured drug: patients who have it in their regimen, and how many had a severe event.

    Every configured drug has a row. A patient counts once for each drug, whatever the
    number of events.
    """
    severe = events.where(F.col("ae_grade") >= cfg.severe_grade).select("patient_id").distinct().withColumn(
        "had_event", F.lit(1))
    taken = F.array_intersect(F.array(*map(F.lit, cfg.drugs)), "treatment_regimen")
    users = patients.select("patient_id", F.explode(taken).alias("drug")).join(severe, "patient_id", "left")
    counts = users.groupBy("drug").agg(F.count("*").alias("n_patients"), F.count("had_event").alias("n_with_event"))
    drugs = patients.sparkSession.createDataFrame([(d,) for d in cfg.drugs], "drug string")
    return drugs.join(counts, "drug", "left").select(
        "drug", F.coalesce("n_patients", F.lit(0)).alias("n_patients"),
        F.coalesce("n_with_event", F.lit(0)).alias("n_with_event"),
        F.try_divide(F.col("n_with_event"), F.col("n_patients")).alias("event_share"))


def _top_names(mentions: DataFrame, entity_type: str, k: int) -> list[str]:
    counts = (mentions.where(F.col("entity_type") == entity_type).groupBy("entity_text")
              .agg(F.count(F.lit(1)).alias("n")))
    rows = counts.orderBy(F.col("n").desc(), F.col("entity_text").asc()).limit(k).collect()
    return [r[0] for r in rows]


def top_pairs(mentions: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct notes per (drug, concept) among the top drugs and top concepts."""
    drugs = _top_names(mentions, "DRUG", cfg.top_drugs)
    aes = _top_names(mentions, "AE", cfg.top_ae_matrix)
    pairs = drug_ae_pairs(mentions).where(F.col("drug").isin(drugs) & F.col("ae").isin(aes))
    return pairs.groupBy("drug", "ae").agg(F.countDistinct("note_id").cast("long").alias("n_notes"))


def drug_ae_matrix(mentions: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zero-filled drug x concept note counts cut to the top drugs and concepts.

    Rows are top drugs that occur in some pair, columns top concepts that occur
    in some pair; the grid is a pivot over a bounded list of concepts.
    """
    drugs = _top_names(mentions, "DRUG", cfg.top_drugs)
    aes = _top_names(mentions, "AE", cfg.top_ae_matrix)
    pairs = drug_ae_pairs(mentions)
    present = sorted(r[0] for r in pairs.where(F.col("ae").isin(aes)).select("ae").distinct()
                     .collect())
    in_drugs = pairs.where(F.col("drug").isin(drugs))
    if not present:
        return in_drugs.select("drug", F.lit(None).cast("string").alias("ae"),
                               F.lit(0).cast("long").alias("n_notes")).where(F.lit(False))
    wide = (in_drugs.groupBy("drug").pivot("ae", present)
            .agg(F.countDistinct("note_id")))
    stack = ", ".join(f"'{a.replace(chr(39), chr(39) * 2)}', `{a}`" for a in present)
    long = wide.selectExpr("drug", f"stack({len(present)}, {stack}) as (ae, n_notes)")
    return long.select("drug", "ae", F.coalesce(F.col("n_notes"), F.lit(0)).cast("long")
                       .alias("n_notes"))


def patient_timeline(mentions: DataFrame, patient_ids: list[str] | None = None,
                     cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Graded AE mentions of chosen patients with the dense rank of their instant.

    The dense rank is the number of distinct graded instants of the patient at
    or before the mention, an as-of total, so a hot patient is not ranked in
    one task.
    """
    graded = graded_mentions(mentions)
    if patient_ids is not None:
        graded = graded.where(F.col("patient_id").isin(list(patient_ids)))
    rows = graded.select("patient_id", "note_id", "timestamp", "entity_text",
                         F.col("severity_grade").cast("int"), micros(F.col("timestamp")).alias("us"))
    inst = rows.select("patient_id", "us").distinct()
    totals = asof_totals(inst.withColumn("n", F.lit(1).cast("long")),
                         inst.withColumn("owner", F.col("us")), ["patient_id"],
                         {"n": "sum"}, cfg.slice_days * DAY_US,
                         target_rows=cfg.slice_target_rows)
    ranks = totals.select("patient_id", F.col("owner").alias("us"),
                          F.col("n").cast("int").alias("visit_no"))
    return rows.join(ranks, on=["patient_id", "us"]).select(
        "patient_id", "note_id", "timestamp", "entity_text", "severity_grade", "visit_no")


def graded_cohort(mentions: DataFrame) -> DataFrame:
    """Distinct patients with at least one graded AE mention."""
    return graded_mentions(mentions).select("patient_id").distinct()


def sample_notes(notes: DataFrame, cfg: AEConfig = DEFAULT_CONFIG,
                 seed: int | None = None) -> DataFrame:
    """A seeded sample of notes for review: 20 rows, or all when there are at most 50.

    Rows are ordered by a hash of the seed and the row contents, so the same
    seed and data give the same sample on any cluster.
    """
    seed = cfg.seed if seed is None else seed
    if notes.limit(cfg.sample_min_rows + 1).count() <= cfg.sample_min_rows:
        return notes
    cols = notes.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (notes.withColumn("_h", key)
            .orderBy("_h", *cols).limit(cfg.sample_size).drop("_h"))


def table_overview(named: dict[str, DataFrame]) -> DataFrame:
    """Row counts of named tables: (table_name, n_rows)."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows") for name, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def class_balance(datasets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count and share of each label per dataset: (dataset, target, n, share)."""
    parts = [df.groupBy(F.col(label).cast("int").alias("target"))
             .agg(F.count(F.lit(1)).cast("long").alias("n"))
             .select(F.lit(name).alias("dataset"), "target", "n")
             for name, (df, label) in datasets.items()]
    counts = reduce(DataFrame.unionByName, parts)
    total = F.sum("n").over(Window.partitionBy("dataset"))
    return counts.withColumn("share", (F.col("n") / total).cast("double"))


# Reference statement in DuckDB SQL over the raw tables: feature rows are the
# labelled notes with target = label, so both datasets share the label counts.
CLASS_BALANCE_SQL = f"""
WITH counts AS (
    SELECT severe_ae_in_period AS target, count(*) AS n FROM ({OUTCOME_LABELS_SQL}) GROUP BY 1
)
SELECT d.dataset, c.target, c.n, c.n / sum(c.n) OVER (PARTITION BY d.dataset) AS share
FROM counts c, (VALUES ('labelled_notes'), ('features')) AS d(dataset)
"""
