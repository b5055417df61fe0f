"""Forecasts made during a season: how they move from load to load, and how early they can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, ForecastConfig
from leaguecast.functions.casts import season_code, season_from_code, season_start_year
from leaguecast.models import linear
from leaguecast.models.metrics import mae
from leaguecast.operators import features as feat
from leaguecast.operators.features import LINEAR_INPUTS
from leaguecast.operators.joins import join_with_nulls
from leaguecast.operators.ordered import checkpointed
from leaguecast.operators.staging import raw_columns_for, stage_rows, with_file_season
from leaguecast.operators.team_matches import FEATURE_MEASURES, staged_columns_for
from leaguecast.plans.standings import staged_for
from leaguecast.sources.tables import read_raw

#: Team-seasons that a division must have at a number of matches before a model is fitted on them.
MIN_TEAM_SEASONS = 60


def past_inputs(spark: SparkSession, base_dir: str, cfg: ForecastConfig, max_cutoff: int) -> DataFrame:
    """Labelled team-seasons before the forecast one, after each number of matches."""
    rows = feat.inputs_after_every_match(staged_for(spark, base_dir, FEATURE_MEASURES), cfg, max_cutoff)
    start = season_start_year(F.col("season"))
    return rows.withColumn("start_year", start).where(
        (start < season_start_year(F.lit(cfg.prediction_season))) & F.col("final_points").isNotNull())


def inputs_per_load(spark: SparkSession, base_dir: str, loads: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Model inputs of the forecast season's teams by each of ``loads`` (file_id, file_name) alone."""
    columns = staged_columns_for(FEATURE_MEASURES)
    rows = read_raw(spark, base_dir).match_rows.select(*raw_columns_for(columns)).join(
        F.broadcast(loads.select("file_id", "file_name")), "file_id")
    staged = stage_rows(with_file_season(rows), columns).where(F.col("season") == cfg.prediction_season)
    # With the load in the season's place, every load is a season of its own.
    features = feat.team_season_features(staged.withColumn("season", F.col("file_id").cast("string")), cfg)
    return feat.with_per_game_rates(features).select(
        F.col("season").cast("long").alias("file_id"), "div", "team", F.col("current_points"),
        *[F.col(c).cast("double").alias(c) for c in LINEAR_INPUTS])


def forecast_drift(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """How every team's forecast final points moved from each load of the current season to the next.

    A team with m matches is forecast by its division's model of team-seasons after m
    matches. All models that a load asks for come from one grouped pass over earlier seasons.
    """
    current = season_from_code(season_code(F.col("file_name"))) == cfg.prediction_season
    by_time = Window.partitionBy("file_name").orderBy("loaded_at", "file_id")
    loads = read_raw(spark, base_dir).season_files.where(current).select(
        "file_id", "file_name", F.lag("file_id").over(by_time).alias("previous_file_id"))
    group = ("div", "matches")
    whole = F.col("matches_played").cast("int").alias("matches")
    inputs = checkpointed(inputs_per_load(spark, base_dir, loads, cfg).select("*", whole))
    # The sums need a rough centre only, and the forecast teams are near it.
    shift = linear.centres(inputs, LINEAR_INPUTS)
    shift["final_points"] = cfg.season_length * shift["points_per_game"]
    train = past_inputs(spark, base_dir, cfg, cfg.cutoff).select("div", whole, *LINEAR_INPUTS, "final_points").join(
        F.broadcast(inputs.select(*group).distinct()), list(group), "left_semi")
    sums = linear.normal_equation_sums(linear.gathered(train, group, LINEAR_INPUTS), group, LINEAR_INPUTS, "final_points", shift)
    models = linear.solve_groups(sums, group, len(LINEAR_INPUTS), MIN_TEAM_SEASONS)
    scored = checkpointed(linear.score_grouped(inputs, models, group, LINEAR_INPUTS, shift).select(
        "file_id", "div", "team", F.col("matches").cast("long").alias("matches_played"), "current_points",
        F.col("prediction").alias("forecast")))
    after = scored.join(loads.where(F.col("previous_file_id").isNotNull()), "file_id")
    before = scored.withColumnsRenamed({"file_id": "previous_file_id", **{
        c: f"previous_{c}" for c in ("matches_played", "current_points", "forecast")}})
    return join_with_nulls(after, before, ("previous_file_id", "div", "team"), "left").select(
        "file_id", "file_name", "div", "team", "previous_matches_played", "matches_played", "previous_current_points",
        "current_points", "previous_forecast", "forecast", (F.col("forecast") - F.col("previous_forecast")).alias("drift"))


def accuracy_by_cutoff(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT, max_cutoff: int = 38) -> DataFrame:
    """Error of the forecast on unseen seasons after each number of matches, beside that of the mean."""
    train = past_inputs(spark, base_dir, cfg, max_cutoff).withColumn("cutoff", F.col("matches_played").cast("int"))
    shift = linear.centres(train, (*LINEAR_INPUTS, "final_points"))
    sums = linear.normal_equation_sums(train, ("cutoff", "season", "start_year"), LINEAR_INPUTS, "final_points", shift)
    models = linear.solve_walk_forward(sums, len(LINEAR_INPUTS), within=("cutoff",))
    scored = linear.score_grouped(train, F.broadcast(models), ("cutoff", "season"), LINEAR_INPUTS, shift).where(
        F.col("intercept").isNotNull()).withColumn("train_mean", F.col("label_mean") + F.lit(shift["final_points"]))
    return scored.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("test_rows"), mae("final_points", "prediction").alias("mae"),
        mae("final_points", "train_mean").alias("baseline_mae"))
