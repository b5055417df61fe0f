"""End-to-end jobs: rebuild the published layers and publish the forecast from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from leaguecast.config import DEFAULT, TEAM_SEASON_KEYS, ForecastConfig
from leaguecast.operators import features as feat
from leaguecast.operators.staging import staged_matches
from leaguecast.operators.team_matches import FEATURE_MEASURES, staged_columns_for
from leaguecast.plans.modelling import FORECAST_TABLE, build_linear_forecast
from leaguecast.plans.standings import FEATURES_TABLE, SPINE_TABLE, STAGED_VIEW
from leaguecast.sources.sinks import publish_table, publish_view, read_published
from leaguecast.sources.tables import read_raw
SPINE_SUMMARY_COLUMNS = ("div", "season", "team", "is_prediction_row", "matches_played",
                         "current_points", "final_points")


def rebuild_layers(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Publish the staged view, then write the feature table and the spine; returns the spine.

    Features and labels are computed once and persisted while both tables are
    written from them; the published view is the full staged layer. Each write
    publishes a new version that replaces the previous one for readers;
    unchanged input gives identical tables.
    """
    raw = read_raw(spark, base_dir)
    staged = publish_view(staged_matches(raw.match_rows, raw.season_files), STAGED_VIEW)
    for_features = staged_matches(raw.match_rows, raw.season_files, staged_columns_for(FEATURE_MEASURES))
    both = feat.features_with_labels(for_features, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    publish_table(both.select(*TEAM_SEASON_KEYS, *feat.feature_columns(cfg)), FEATURES_TABLE)
    spine = feat.keep_eligible(both, cfg).select(
        *TEAM_SEASON_KEYS, feat.prediction_flag(cfg).alias("is_prediction_row"),
        *feat.spine_columns(cfg), *feat.LABEL_COLUMNS)
    publish_table(spine, SPINE_TABLE)
    both.unpersist()
    return read_published(spark, SPINE_TABLE)


def build_feature_tables(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Rebuild the staged view, feature table and training spine from the raw table in one run."""
    return rebuild_layers(spark, base_dir, cfg).select(*SPINE_SUMMARY_COLUMNS)


def forecast_entry(spark: SparkSession, base_dir: str, prediction_season: str = DEFAULT.prediction_season,
                   cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """From raw loads to the published forecast table for ``prediction_season``.

    Rebuilds every layer, fits and stores the linear model on the published
    spine, writes the forecast table and names each division.
    """
    cfg = replace(cfg, prediction_season=prediction_season)
    spine = rebuild_layers(spark, base_dir, cfg)
    design = feat.design_matrix(spine).persist(StorageLevel.MEMORY_AND_DISK)
    forecast = build_linear_forecast(design, cfg).table
    publish_table(forecast, FORECAST_TABLE)
    divisions = read_raw(spark, base_dir).divisions.select("div", "name", "country")
    return read_published(spark, FORECAST_TABLE).join(divisions, "div").select(
        "div", "name", "country", "team", "current_points", "predicted_final_points", "predicted_position")
