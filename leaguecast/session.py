"""Session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "leaguecast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, stored models and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; where that is unset, the
    session's warehouse folder. Both are settings of the cluster, so every
    executor sees the same storage.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/") + "/leaguecast"


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named table that a job writes and later jobs read."""
    return f"{work_dir(spark)}/tables/{name}"
