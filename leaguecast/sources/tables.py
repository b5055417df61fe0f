"""Access to the three raw tables of a deployment.

``match_rows`` holds one row per loaded file line with every match field as text,
``season_files`` one row per load of a season file, ``divisions`` one row per
division. All three are Parquet tables named ``<name>.parquet`` in one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    match_rows: DataFrame
    season_files: DataFrame
    divisions: DataFrame


def read_raw(spark: SparkSession, base_dir: str) -> RawTables:
    """The raw tables of ``base_dir``; reads are lazy, so unused tables cost nothing."""
    return RawTables(
        match_rows=read_table(spark, base_dir, "match_rows"),
        season_files=read_table(spark, base_dir, "season_files"),
        divisions=read_table(spark, base_dir, "divisions"),
    )
