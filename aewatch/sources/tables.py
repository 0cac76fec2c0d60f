"""Raw table readers.

The three clinic exports arrive as Parquet (preferred: splittable, column
pruning and predicate pushdown reach the scan) or as CSV with quoted multi-line
notes. CSV columns are read as text; the loaders do all typing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATIENTS_TABLE = "patient_baseline"
NOTES_TABLE = "clinical_notes"
EVENTS_TABLE = "recorded_ae_events"
PROGRESS_NOTES_TABLE = "progress_notes"
RAW_TABLES = (PATIENTS_TABLE, NOTES_TABLE, EVENTS_TABLE)


# Texts that stand for a missing value in CSV exports.
MISSING = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan",
           "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one table from a Parquet file/folder or a CSV file, by extension."""
    if path.lower().endswith(".csv"):
        raw = (spark.read.option("header", True).option("multiLine", True)
               .option("escape", '"').option("inferSchema", False).csv(path))
        return raw.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING), F.col(f"`{c}`")).alias(c)
                            for c in raw.columns])
    return spark.read.parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named raw table: ``name.parquet`` of the folder, else ``name.csv``.

    Spark looks the files up itself, so the folder may lie on any storage it can reach.
    """
    base = f"{data_dir.rstrip('/')}/{name}"
    try:
        return read_table(spark, f"{base}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_table(spark, f"{base}.csv")


def require_columns(df: DataFrame, names, table: str) -> None:
    """Refuse input that lacks an essential column."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required column(s): {', '.join(missing)}")
