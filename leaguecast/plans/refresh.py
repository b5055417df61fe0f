"""Incremental refresh of the training spine for the division-seasons that new loads touch.

The refreshed spine lives in append-only folders: rows recomputed by each refresh,
the (div, season) pairs each refresh recomputed, and the last load time each
refresh processed. Readers keep a pair's rows from the newest refresh that
touched it, so a refresh rewrites only the pairs of new loads, every other pair
keeps its rows, and a pair left without rows reads as empty.

A refresh files the match lines of new loads by season, and notes which pairs each
load has. It then reads the seasons of the pairs it recomputes and no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, DIV_SEASON_KEYS, ForecastConfig
from leaguecast.operators import features as feat
from leaguecast.operators.joins import join_with_nulls
from leaguecast.operators.staging import is_blank, latest_loads, raw_columns_for, stage_rows, with_file_season
from leaguecast.operators.team_matches import FEATURE_MEASURES, staged_columns_for
from leaguecast.session import work_dir
from leaguecast.sources.sinks import new_version
from leaguecast.sources.tables import read_raw

SPINE_SUMMARY_COLUMNS = ("div", "season", "team", "is_prediction_row", "matches_played",
                         "current_points", "final_points")


@dataclass(frozen=True)
class RefreshTables:
    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def load_pairs(self) -> str:
        return f"{self.root}/load_pairs"

    @property
    def touched(self) -> str:
        return f"{self.root}/touched"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def refresh_tables(spark: SparkSession, name: str) -> RefreshTables:
    return RefreshTables(f"{work_dir(spark)}/refresh/{name}")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_processed(spark: SparkSession, tables: RefreshTables):
    """The newest load time any refresh processed, or None before the first refresh."""
    state = _read(spark, tables.state)
    return None if state is None else state.agg(F.max("processed_until")).first()[0]


def _at(t) -> F.Column:
    """A load-time literal without a time zone, as ``loaded_at`` is stored."""
    return F.lit(str(t)).cast("timestamp_ntz")


SEASON_FOLDER = "season_folder"


def file_new_lines(match_rows: DataFrame, new: DataFrame, tables: RefreshTables, columns, version: str) -> None:
    """Add the lines of the ``new`` loads to the lines kept by season, and the loads' (div, season) pairs.

    A season's folder is named with a letter in front, so that it is never read as a number.
    """
    season = F.coalesce("season", "file_season")
    rows = with_file_season(match_rows.select(*raw_columns_for(columns)).join(new.select("file_id", "file_name"), "file_id"))
    rows = rows.withColumns({"version": F.lit(version), SEASON_FOLDER: F.concat(F.lit("s"), season)})
    rows.repartition(SEASON_FOLDER, F.pmod("file_id", F.lit(32))).write.mode("append").partitionBy(
        "version", SEASON_FOLDER).parquet(tables.lines)
    written = match_rows.sparkSession.read.parquet(tables.lines).where(F.col("version") == version)
    written.where(~is_blank()).select("file_name", "div", season.alias("season")).distinct().write.mode("append").parquet(
        tables.load_pairs)


def lines_of_seasons(spark: SparkSession, tables: RefreshTables, pairs: DataFrame) -> DataFrame:
    """Kept lines of the seasons in ``pairs``; a history has a few dozen seasons at most."""
    seasons = [r["season"] for r in pairs.select("season").distinct().collect()]
    wanted = F.coalesce(F.col(SEASON_FOLDER).isin([f"s{s}" for s in seasons if s is not None]), F.lit(None in seasons))
    return spark.read.parquet(tables.lines).where(wanted)


def refresh_spine(spark: SparkSession, base_dir: str, tables: RefreshTables, up_to=None,
                  cfg: ForecastConfig = DEFAULT) -> int:
    """Bring the refreshed spine up to the loads with ``loaded_at`` at most ``up_to`` (all if None).

    Returns the number of new loads processed; with none, nothing is written.
    """
    raw = read_raw(spark, base_dir)
    loads = raw.season_files if up_to is None else raw.season_files.where(F.col("loaded_at") <= _at(up_to))
    since = last_processed(spark, tables)
    new = loads if since is None else loads.where(F.col("loaded_at") > _at(since))
    summary = new.agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("until")).first()
    if not summary["n"]:
        return 0
    columns = staged_columns_for(FEATURE_MEASURES)
    version = new_version()
    file_new_lines(raw.match_rows, new, tables, columns, version)
    # Pairs of every load of a file name that has a new load: the new rows and the rows they replace.
    pairs = spark.read.parquet(tables.load_pairs).join(new.select("file_name"), "file_name", "left_semi").select(
        *DIV_SEASON_KEYS).distinct()
    lines = lines_of_seasons(spark, tables, pairs).join(latest_loads(loads).select("file_id"), "file_id", "left_semi")
    current = join_with_nulls(stage_rows(lines, columns), pairs, DIV_SEASON_KEYS, "left_semi")
    spine = feat.training_spine(current, cfg)
    spine.withColumn("version", F.lit(version)).write.mode("append").parquet(tables.rows)
    pairs.withColumn("version", F.lit(version)).write.mode("append").parquet(tables.touched)
    spark.createDataFrame([(version, summary["until"])], "version string, processed_until timestamp_ntz") \
        .write.mode("append").parquet(tables.state)
    return summary["n"]


def read_refreshed(spark: SparkSession, tables: RefreshTables) -> DataFrame:
    """The refreshed spine: each pair's rows from the newest refresh that touched it."""
    touched = spark.read.parquet(tables.touched)
    newest = touched.withColumn("_newest", F.max("version").over(Window.partitionBy(*DIV_SEASON_KEYS))) \
        .where(F.col("version") == F.col("_newest")).select(*DIV_SEASON_KEYS, "version")
    keys = [*DIV_SEASON_KEYS, "version"]
    rows = spark.read.parquet(tables.rows)
    on = [rows[k].eqNullSafe(newest[k]) for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    return rows.join(newest, cond, "left_semi").drop("version")


def default_refresh_time(season_files: DataFrame, fraction: float = 0.9):
    """A load time before which about ``fraction`` of all loads happened."""
    return season_files.select(F.percentile_approx(F.col("loaded_at").cast("timestamp").cast("long"),
                                                   fraction, 10_000).alias("t")).select(
        F.timestamp_seconds("t").cast("timestamp_ntz")).first()[0]


def incremental_feature_refresh(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT,
                                name: str | None = None) -> DataFrame:
    """Build the spine from the loads up to a time t, then refresh it with every later load."""
    tables = refresh_tables(spark, name or f"training_spine_{new_version()}")
    t = default_refresh_time(read_raw(spark, base_dir).season_files)
    refresh_spine(spark, base_dir, tables, up_to=t, cfg=cfg)
    refresh_spine(spark, base_dir, tables, cfg=cfg)
    return read_refreshed(spark, tables).select(*SPINE_SUMMARY_COLUMNS)
