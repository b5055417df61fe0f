"""Publishing derived tables and views.

A published table is an immutable snapshot: every publish writes a new version
folder and then appends one row to the table's manifest. Readers take the newest
version in the manifest, so a rerun replaces a table for every later reader while
no job ever deletes data, and a half-written version is never visible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.session import work_dir


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL and later jobs of this session."""
    df.createOrReplaceTempView(name)
    return df


def _manifest_path(spark: SparkSession, name: str, kind: str) -> str:
    """Manifest of one table or model: reading it touches only that name's versions."""
    return f"{work_dir(spark)}/manifests/{kind}/{name}"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def register_version(spark: SparkSession, name: str, kind: str, path: str, version: str) -> None:
    """Record a committed version of a table or model in the manifest."""
    row = spark.createDataFrame([(name, kind, version, path)],
                                "name string, kind string, version string, path string")
    row.coalesce(1).write.mode("append").parquet(_manifest_path(spark, name, kind))


def publish_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the new version of table ``name``; returns the version folder."""
    spark = df.sparkSession
    version = new_version()
    path = f"{work_dir(spark)}/tables/{name}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    register_version(spark, name, "table", path, version)
    return path


def latest_version_path(spark: SparkSession, name: str, kind: str = "table") -> str | None:
    """Folder of the newest committed version of ``name``, or None if never published."""
    try:
        manifest = spark.read.parquet(_manifest_path(spark, name, kind))
    except AnalysisException:
        return None
    rows = manifest.orderBy(F.desc("version")).select("path").limit(1).collect()
    return rows[0]["path"] if rows else None


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of a published table."""
    path = latest_version_path(spark, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has not been published")
    return spark.read.parquet(path)
