"""Sinks: tables, models and metrics written under the shared output folder.

Every write goes to a new timestamped folder under
:func:`aewatch.session.output_root`, so runs never overwrite each other and
nothing is deleted. Reading a written table back also cuts the lineage of a
long plan before it is reused by several jobs.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession

from aewatch.session import output_root


def stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


def output_path(spark: SparkSession, kind: str, name: str) -> str:
    return f"{output_root(spark).rstrip('/')}/{kind}/{name}_{stamp()}"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``tables/<name>_<timestamp>`` and read it back."""
    spark = df.sparkSession
    path = output_path(spark, "tables", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_json(df: DataFrame, name: str) -> str:
    """Write ``df`` as JSON lines under ``metrics/<name>_<timestamp>``; return the path."""
    path = output_path(df.sparkSession, "metrics", name)
    df.write.mode("errorifexists").json(path)
    return path


def write_scalars(spark: SparkSession, name: str, values: dict) -> str:
    """Write one JSON row of scalar results; return the path."""
    row = spark.createDataFrame([(json.dumps(values, default=str),)], "value string")
    path = output_path(spark, "metrics", name)
    row.coalesce(1).write.mode("errorifexists").text(path)
    return path

