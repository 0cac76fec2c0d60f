"""Multi-party dialogues as chat training examples, one per participant.

For each participant the dialogue is rendered with that speaker as the assistant and
all others as named users. The spans to learn from are the assistant's turns.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.operators.ranks import global_index

# Roles that give instructions and never become a participant.
INSTRUCTIONS = ("system",)
TURNS_PER_PART = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Characters that could end a name or start a mark, and the percent sign that stands in for them.
ESCAPED = "%<>| \n\r\t"
NAMELESS, TAKEN = "unknown", "%75nknown"


def _name(role: Column) -> Column:
    """A name for a header; different roles keep different names."""
    for char in ESCAPED:
        role = F.replace(role, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.when(role.isNull(), NAMELESS).when(role == NAMELESS, TAKEN).otherwise(role)


def _header(turn: Column, speaker: Column) -> Column:
    role = (F.when(turn["role"].isin(*INSTRUCTIONS), turn["role"])
            .when(turn["role"] == speaker, F.lit("assistant"))
            .otherwise(F.concat(F.lit("user name="), turn["role"])))
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """(conv_id, part, speaker, text, spans) for each participant of each dialogue.

    ``turns`` has conv_id, turn, role and text. A dialogue of more than ``turns_per_part`` turns comes
    in parts of that many, so that no group grows with the table. Every part is rendered for every
    participant of the whole dialogue, and later parts repeat the instructions given before them.
    ``spans`` are the (start, end) character ranges of the speaker's own turns with their end marks.

    Turns are ordered by turn, role and text (its first 64 characters, then its digest), null turn
    numbers first; repeated rows count once. A null role is a speaker of its own, ``unknown``, a null text is
    empty, and rows without conv_id take no part. Marks inside a text are broken up so that they
    cannot end a turn. Dialogues with instructions only give no row.
    """
    safe = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", _name(F.col("role")).alias("role"), safe.alias("text")).distinct()
    placed = global_index(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"),
                                 F.left("text", F.lit(64)), F.md5("text")])
    said = F.struct("idx", "role", "text")
    instructs = F.col("role").isin(*INSTRUCTIONS)
    whole = placed.groupBy("conv_id").agg(
        F.min("idx").alias("first"), F.array_sort(F.collect_set(F.when(~instructs, F.col("role")))).alias("speakers"),
        F.array_sort(F.collect_list(F.when(instructs, said))).alias("instructions"))
    part = F.floor((F.col("idx") - F.col("first")) / turns_per_part)
    parts = placed.join(whole.select("conv_id", "first"), "conv_id").groupBy("conv_id", part.alias("part")).agg(
        F.min("idx").alias("start"), F.array_sort(F.collect_list(said)).alias("said"))
    earlier = F.filter("instructions", lambda t: t["idx"] < F.col("start"))
    views = parts.join(whole, "conv_id").select(
        "conv_id", "part", F.concat(earlier, "said").alias("said"), F.explode("speakers").alias("speaker"))
    speaker = F.col("speaker")
    pieces = views.withColumn("pieces", F.transform("said", lambda t: F.struct(
        _header(t, speaker).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"),
        (t["role"] == speaker).alias("own"))))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["head"]) + F.length(p["body"]) + 1).alias("at"),
            F.when(p["own"], F.array_append(a["spans"], F.struct(
                (a["at"] + F.length(p["head"])).alias("start"),
                (a["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end"))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return pieces.select("conv_id", "part", "speaker", text.alias("text"), spans.alias("spans"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples from every participant's side of every conversation."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
