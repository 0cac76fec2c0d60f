"""Prepare a document table for language-model training.

Toxic documents, near-duplicates and documents that repeat a benchmark are removed,
secrets are blanked out, and the texts that are left are encoded as tokens. Each stage
takes the session, the documents its predecessor kept and the folder of the input
tables. All but the last return the columns of the document table. ``run`` writes the
result of each stage to the shared folder and reads it again, so that a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm import byte_bpe, decontamination, secret_scan, simhash, toxicity
from aewatch.plans.outputs import write_table
from aewatch.session import ensure_checkpoint_dir

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below 0.5 by their nearest labelled examples."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~toxicity.is_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train_model(docs, labels), into="_toxicity")
    return scored.where(F.col("_toxicity")["score"] < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, if any has one.

    Ids can be missing or repeated, so rows are told apart by a number of their own.
    """
    ensure_checkpoint_dir(spark)
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = simhash.near_duplicates(rows, key="_row", shingle_words=3, max_bits=3)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.match_benchmark(docs, benchmark, into="_overlap")
    return found.where(~decontamination.is_contaminated("_overlap")).drop("_overlap")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    model = secret_scan.train_model(secret_scan.labelled_tokens(docs))
    clean = secret_scan.redact(secret_scan.find_secrets(docs, model, into="_secrets"), spans="_secrets")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids per document, and whether they decode to the very text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return byte_bpe.encode_texts(docs, ranks, into="_bpe").select(
        "doc_id", "lang", "source", F.size(F.col("_bpe")["ids"]).alias("n_tokens"),
        F.col("_bpe")["ids"].alias("ids"), (F.col("_bpe")["decoded"] == text).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; return the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
