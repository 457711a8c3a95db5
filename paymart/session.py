"""Spark session defaults for local runs, tests and timing.

On a cluster the session comes from the cluster's own configuration; this
helper only fills settings that are unset, so cluster values always win.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, scratch: str | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    ``scratch`` (a fresh folder per run) holds the warehouse, and the
    checkpoint folder only when the environment names none.
    """
    scratch = scratch or tempfile.mkdtemp(prefix="paymart-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("paymart")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, f"{scratch}/checkpoints")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The folder ``DataFrame.checkpoint`` writes to.

    The session's own setting wins: the context's checkpoint folder, else
    ``spark.checkpoint.dir``.  Only when both are unset is ``fallback`` used,
    or else a folder under the session's warehouse location, which is shared
    storage on a cluster (never a machine-local temporary folder).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return target
