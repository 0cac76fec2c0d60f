"""Dose, frequency and duration of the drugs that notes mention.

The details of a drug stand in the text after its name, up to the next drug or the end
of the sentence or list item. Each is the first phrase of its kind there, read into a
typed value. Built-in expressions do all the work in the stage that finds the drugs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.functions.text import DRUG
from aewatch.operators import text

# The details end at a line break, one of these marks, or a full stop that is no decimal point.
_END = r"[\n\r;!?]|(?<![0-9])\.|\.(?![0-9])"
_ALONE = r"(?<![\p{L}\p{N}])(?:%s)(?![\p{L}\p{N}])"
# Longer units first, so that the longest that fits is taken.
DOSE = r"(?<![\p{L}\p{N}.,])([0-9]+(?:\.[0-9]+)?) ?(mg/m2|mg/kg|mcg|mg|g)(?![\p{L}\p{N}])"
INTERVAL = _ALONE % ("(twice daily|bid)|(daily)|(weekly)|every ([0-9]+) days?|q([0-9]+)d"
                     "|every ([0-9]+) weeks?|q([0-9]+)w")
# Days that each group of INTERVAL stands for, times its number where it has one.
INTERVAL_DAYS = ((0.5, False), (1.0, False), (7.0, False), (1.0, True), (1.0, True), (7.0, True), (7.0, True))
DURATION = _ALONE % "(?:for|x) ([0-9]+) (day|week)s?"


def _group(details: Column, pattern: str, group: int) -> Column:
    """The group of the first match, null where it took no part."""
    return F.nullif(F.regexp_extract(details, pattern, group), F.lit(""))


def _interval(details: Column) -> Column:
    days = []
    for group, (length, numbered) in enumerate(INTERVAL_DAYS, 1):
        found = _group(details, INTERVAL, group)
        days.append(found.try_cast("double") * length if numbered else F.when(found.isNotNull(), F.lit(length)))
    return F.coalesce(*days)


def drug_dosing(notes: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per drug mention of each note row, with what is said about its use.

    Columns: note_id, patient_id, timestamp, start (token position), drug, dose, dose_unit,
    interval_days, duration_days. What is missing is null, and so is a number too large for its type.
    """
    drugs = F.filter("entities", lambda e: e["label"] == DRUG)
    after = lambda e: F.coalesce(
        F.array_min(F.transform(F.filter(drugs, lambda d: d["start"] >= e["end"]), lambda d: d["start"])),
        F.size("pieces"))
    found = text.annotate(notes, cfg).select("note_id", "patient_id", "timestamp", F.transform(
        drugs, lambda e: F.struct(e["start"].alias("start"), e["concept"].alias("drug"), F.array_join(
            F.slice("pieces", e["end"] + 1, after(e) - e["end"]), "").alias("tail"))).alias("drugs"))
    rows = found.select("note_id", "patient_id", "timestamp", F.inline_outer("drugs")).where(F.col("start").isNotNull())
    details = F.regexp_replace(F.lower(F.split("tail", _END, 2)[0]), "[ \t]+", " ")
    rows = rows.select("note_id", "patient_id", "timestamp", "start", "drug", details.alias("details"))
    days = _group(F.col("details"), DURATION, 1).try_cast("double") * F.when(
        _group(F.col("details"), DURATION, 2) == "week", 7).otherwise(1)
    return rows.select(
        "note_id", "patient_id", "timestamp", "start", "drug",
        _group(F.col("details"), DOSE, 1).try_cast("double").alias("dose"), _group(F.col("details"), DOSE, 2).alias("dose_unit"),
        _interval(F.col("details")).alias("interval_days"), days.try_cast("int").alias("duration_days"))
