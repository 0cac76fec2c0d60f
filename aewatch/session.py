"""Session helpers: UTC time, adaptive execution and the shared output folder."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.aewatch.outputDir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all time texts are UTC wall-clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables, models and metrics.

    Taken from ``spark.aewatch.outputDir`` when set, else a sub-folder of the
    cluster's ``spark.checkpoint.dir``, else of the SQL warehouse folder. It
    depends on settings only, so it stays the same for the whole session. On a cluster,
    a warehouse folder on the driver's own disk is refused.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/aewatch"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and urlparse(warehouse).scheme in ("", "file"):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all machines share")
    return warehouse.rstrip("/") + "/aewatch"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one under the output root only if unset."""
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or (output_root(spark).rstrip("/") + "/checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def local_session(app: str = "aewatch", cores: int | None = None,
                  shuffle_partitions: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (for tests and tools)."""
    master = f"local[{cores}]" if cores else "local[*]"
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("AEWATCH_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if scratch:
        builder = (builder.config("spark.checkpoint.dir", scratch + "/checkpoints")
                   .config("spark.sql.warehouse.dir", scratch + "/warehouse"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch:
        spark.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    return spark
