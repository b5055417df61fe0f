"""Jobs that prepare model data, split it, fit, store, forecast and evaluate.

Model data is the design matrix: one row per spine team-season, a few thousand
rows per unit of match data. It is persisted once per job because the fits
pass over it many times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, TEAM_SEASON_KEYS, ForecastConfig
from leaguecast.functions.casts import season_start_year
from leaguecast.models import boosted as gbt
from leaguecast.models import linear
from leaguecast.models.forecast import comparison_table, predicted_table, round_half_even, round_half_up
from leaguecast.models.impute import apply_fill, fit_median
from leaguecast.models.metrics import evaluate, mae
from leaguecast.models.parallel import run_concurrently
from leaguecast.models.splits import auto_split as choose_auto_split
from leaguecast.models.splits import holdout_split as split_holdout
from leaguecast.models.store import load_model, save_model
from leaguecast.operators import features as feat
from leaguecast.operators.features import LINEAR_INPUTS, TREE_INPUTS, prediction_rows, training_rows
from leaguecast.operators.team_matches import FEATURE_MEASURES
from leaguecast.plans.reference_sql import FEATURE_CTES, with_ctes
from leaguecast.plans.standings import staged_for
from leaguecast.sources.sinks import publish_table, read_published

LINEAR_MODEL = "final_points_linear"
FORECAST_TABLE = "linear_forecast"
FORECAST_RUNS_TABLE = "linear_forecast_runs"


def spine(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return feat.training_spine(staged_for(spark, base_dir, FEATURE_MEASURES), cfg)


def design(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The design matrix of ``base_dir``, persisted for repeated passes."""
    return feat.design_matrix(spine(spark, base_dir, cfg)).persist(StorageLevel.MEMORY_AND_DISK)


DESIGN_MATRIX_COLUMNS = (*TEAM_SEASON_KEYS, "is_prediction_row", "final_points", *TREE_INPUTS)


def design_matrix(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """All 14 model inputs and the label per spine row, with the per-game rates the models add."""
    return feat.design_matrix(spine(spark, base_dir, cfg)).select(*DESIGN_MATRIX_COLUMNS)


DESIGN_MATRIX_SQL = with_ctes(FEATURE_CTES, "SELECT " + ", ".join(DESIGN_MATRIX_COLUMNS) + " FROM design")

TRAINING_CTE = """,
training AS (SELECT * FROM design WHERE NOT is_prediction_row AND final_points IS NOT NULL)"""


def filled_design(dm: DataFrame, approximate: bool = False) -> DataFrame:
    """Design rows with ``filled_win_prob``: the training median where the probability is NULL."""
    fill = fit_median(training_rows(dm), "avg_implied_win_prob", approximate=approximate)
    return apply_fill(dm, fill, "avg_implied_win_prob", "filled_win_prob")


def median_impute(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Missing implied win probability filled with the training rows' median, on every row."""
    out = filled_design(design(spark, base_dir, cfg))
    return out.select(*TEAM_SEASON_KEYS, "is_prediction_row", "fill_value", "filled_win_prob")


MEDIAN_IMPUTE_SQL = with_ctes(FEATURE_CTES + TRAINING_CTE, """,
fill AS (SELECT median(avg_implied_win_prob)::DOUBLE AS fill_value FROM training)
SELECT div, season, team, is_prediction_row, fill_value, coalesce(avg_implied_win_prob, fill_value) AS filled_win_prob
FROM design, fill""")


def approx_median_impute(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """As median_impute, with the median from a quantile sketch instead of a full count."""
    out = filled_design(design(spark, base_dir, cfg), approximate=True)
    return out.select(*TEAM_SEASON_KEYS, "fill_value", "filled_win_prob")


def holdout_split(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Training rows split 80/20 into train and test by a seeded hash of their keys."""
    return split_holdout(training_rows(design(spark, base_dir, cfg)), TEAM_SEASON_KEYS, cfg).select(
        *TEAM_SEASON_KEYS, "split")


def _ranked_training(k_expr: str) -> str:
    return f""",
ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5(concat_ws('|', '42', div, season, team)), div, season, team) AS rk,
    count(*) OVER () AS n
  FROM training
),
picked AS (SELECT *, rk <= ({k_expr}) AS picked FROM ranked)"""


HOLDOUT_SPLIT_SQL = with_ctes(FEATURE_CTES + TRAINING_CTE + _ranked_training("CAST(ceil(n * 0.2) AS BIGINT)"), """
SELECT div, season, team, CASE WHEN picked THEN 'test' ELSE 'train' END AS split FROM picked""")


def auto_split(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The linear model's evaluation split, sized automatically from the training rows."""
    return choose_auto_split(training_rows(design(spark, base_dir, cfg)), TEAM_SEASON_KEYS, cfg).select(
        *TEAM_SEASON_KEYS, "split", "policy")


AUTO_SPLIT_SQL = with_ctes(FEATURE_CTES + TRAINING_CTE + _ranked_training(
    "CASE WHEN n < 500 THEN 0 WHEN n <= 50000 THEN CAST(ceil(n * 0.2) AS BIGINT) ELSE 10000 END"), """
SELECT div, season, team, CASE WHEN picked THEN 'eval' ELSE 'train' END AS split,
  CASE WHEN n < 500 THEN 'none' WHEN n <= 50000 THEN 'fraction' ELSE 'fixed' END AS policy
FROM picked""")


def dataset_profile(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Rows, inputs, missing probabilities, divisions and seasons per modelling set."""
    dm = design(spark, base_dir, cfg)
    split = split_holdout(training_rows(dm), TEAM_SEASON_KEYS, cfg).select(*TEAM_SEASON_KEYS, "split")
    tagged = dm.join(split, list(TEAM_SEASON_KEYS), "left")
    is_training = ~F.col("is_prediction_row") & F.col("final_points").isNotNull()
    sets = F.array_compact(F.array(
        F.lit("spine"),
        F.when(is_training, F.lit("training")),
        F.when(F.col("is_prediction_row"), F.lit("prediction")),
        F.when(F.col("split") == "train", F.lit("holdout_train")),
        F.when(F.col("split") == "test", F.lit("holdout_test"))))
    return (tagged.select(F.explode(sets).alias("set"), "div", "season", "avg_implied_win_prob")
            .groupBy("set").agg(
                F.count(F.lit(1)).alias("rows"), F.lit(len(TREE_INPUTS)).alias("inputs"),
                F.count_if(F.col("avg_implied_win_prob").isNull()).alias("null_win_prob"),
                F.count_distinct("div").alias("divisions"), F.count_distinct("season").alias("seasons")))


DATASET_PROFILE_SQL = with_ctes(FEATURE_CTES + TRAINING_CTE + _ranked_training("CAST(ceil(n * 0.2) AS BIGINT)"), """,
tagged AS (
  SELECT 'spine' AS set, div, season, avg_implied_win_prob FROM design
  UNION ALL SELECT 'training', div, season, avg_implied_win_prob FROM training
  UNION ALL SELECT 'prediction', div, season, avg_implied_win_prob FROM design WHERE is_prediction_row
  UNION ALL SELECT 'holdout_train', div, season, avg_implied_win_prob FROM picked WHERE NOT picked
  UNION ALL SELECT 'holdout_test', div, season, avg_implied_win_prob FROM picked WHERE picked
)
SELECT set, count(*) AS rows, 14 AS inputs, count(*) FILTER (WHERE avg_implied_win_prob IS NULL) AS null_win_prob,
  count(DISTINCT div) AS divisions, count(DISTINCT season) AS seasons
FROM tagged GROUP BY set""")


def linear_fit(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Least-squares fit on all training rows, returned as fitted values."""
    train = training_rows(design(spark, base_dir, cfg))
    model = linear.fit_linear(train, LINEAR_INPUTS)
    return linear.predict(model, train, (*TEAM_SEASON_KEYS, "final_points")).withColumnRenamed("prediction", "fitted")


def boosted_training(dm: DataFrame) -> DataFrame:
    """Training rows with the implied probability filled by the training median."""
    filled = filled_design(dm)
    return (training_rows(filled).withColumn("avg_implied_win_prob", F.col("filled_win_prob"))
            .drop("filled_win_prob", "fill_value"))


def boosted_fit(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Boosted trees on the 14 inputs, scored on the training rows they learned from."""
    train = boosted_training(design(spark, base_dir, cfg)).persist(StorageLevel.MEMORY_AND_DISK)
    model = gbt.fit_boosted(train, TREE_INPUTS, cfg=cfg)
    return gbt.predict_boosted(model, train, TREE_INPUTS, (*TEAM_SEASON_KEYS, "final_points"))


def model_store(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Save the linear model under a name, save a refit over it, load it back and score."""
    dm = design(spark, base_dir, cfg)
    train = training_rows(dm)
    save_model(spark, linear.fit_linear(train, LINEAR_INPUTS), LINEAR_MODEL)
    refit = linear.fit_linear(train, LINEAR_INPUTS)
    save_model(spark, refit, LINEAR_MODEL)
    loaded = load_model(spark, LINEAR_MODEL)
    current = prediction_rows(dm)
    before = linear.predict(refit, current, ("div", "team", *LINEAR_INPUTS)).withColumnRenamed("prediction", "before")
    return linear.predict(loaded, before, ("div", "team", "before")).withColumnRenamed("prediction", "after")


@dataclass(frozen=True)
class LinearForecast:
    table: DataFrame
    policy: str
    training_rows: int
    eval_rows: int
    eval_mae: float | None
    baseline_mae: float | None


def build_linear_forecast(dm: DataFrame, cfg: ForecastConfig = DEFAULT, store: bool = True) -> LinearForecast:
    """Fit on the train part of the automatic split, score the forecast season, report the split."""
    spark = dm.sparkSession
    split = choose_auto_split(training_rows(dm), TEAM_SEASON_KEYS, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    model = linear.fit_linear(train, LINEAR_INPUTS)
    if store:
        save_model(spark, model, LINEAR_MODEL)
    info = split.groupBy("policy").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col("split") == "eval").alias("eval_rows"),
                                       F.avg(F.when(F.col("split") == "train", F.col("final_points"))).alias("mean"))
    info_row = info.first()
    eval_mae = baseline_mae = None
    if info_row["eval_rows"]:
        held = linear.predict(model, split.where(F.col("split") == "eval"), ("final_points",))
        scores = held.agg(mae("final_points", "prediction").alias("m"),
                          F.avg(F.abs(F.col("final_points") - F.lit(info_row["mean"]))).alias("b")).first()
        eval_mae, baseline_mae = scores["m"], scores["b"]
    scored = linear.predict(model, prediction_rows(dm), ("div", "team", "current_points"))
    table = predicted_table(scored.withColumn("current_points", F.col("current_points").cast("long")))
    return LinearForecast(table, info_row["policy"], info_row["n"], info_row["eval_rows"], eval_mae, baseline_mae)


def linear_forecast(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Fit the linear model on past seasons, store it and publish the forecast final table."""
    result = build_linear_forecast(design(spark, base_dir, cfg), cfg)
    publish_table(result.table, FORECAST_TABLE)
    runs = spark.createDataFrame(
        [(cfg.prediction_season, result.policy, result.training_rows, result.eval_rows,
          result.eval_mae, result.baseline_mae)],
        "season string, policy string, training_rows bigint, eval_rows bigint, eval_mae double, baseline_mae double")
    publish_table(runs, FORECAST_RUNS_TABLE)
    return read_published(spark, FORECAST_TABLE)


def boosted_forecast(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trees fitted on all past seasons forecast the season in progress beside the linear forecast.

    The tree fit and the linear forecast are independent and run concurrently.
    """
    dm = design(spark, base_dir, cfg)
    train = boosted_training(dm).persist(StorageLevel.MEMORY_AND_DISK)
    model, linear_result = run_concurrently(
        spark,
        lambda: gbt.fit_boosted(train, TREE_INPUTS, cfg=cfg),
        lambda: build_linear_forecast(dm, cfg, store=False))
    current = prediction_rows(filled_design(dm)).withColumn("avg_implied_win_prob", F.col("filled_win_prob"))
    scored = gbt.predict_boosted(model, current, TREE_INPUTS, ("div", "team", "current_points"))
    boosted_side = scored.select("div", "team", F.col("current_points").cast("long").alias("current_points"),
                                 round_half_even(F.col("prediction")).alias("boosted_prediction"))
    linear_side = linear_result.table.select(
        "div", "team", F.col("predicted_final_points").alias("linear_prediction"))
    return comparison_table(boosted_side, linear_side)


def forecast_evaluation(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """MAE and R squared of both models, in sample and on a held-out fifth of past team-seasons.

    The four fits are independent and run concurrently.
    """
    dm = design(spark, base_dir, cfg)
    train_all = training_rows(dm)
    split = split_holdout(train_all, TEAM_SEASON_KEYS, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    part_train, part_test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    boosted_all = boosted_training(dm).persist(StorageLevel.MEMORY_AND_DISK)
    b_split = boosted_all.join(split.select(*TEAM_SEASON_KEYS, "split"), list(TEAM_SEASON_KEYS))
    b_train, b_test = b_split.where(F.col("split") == "train"), b_split.where(F.col("split") == "test")
    lin_all, lin_part, tree_all, tree_part = run_concurrently(
        spark,
        lambda: linear.fit_linear(train_all, LINEAR_INPUTS),
        lambda: linear.fit_linear(part_train, LINEAR_INPUTS),
        lambda: gbt.fit_boosted(boosted_all, TREE_INPUTS, cfg=cfg),
        lambda: gbt.fit_boosted(b_train, TREE_INPUTS, cfg=cfg))
    keep = (*TEAM_SEASON_KEYS, "final_points")
    scored = [
        linear.predict(lin_all, train_all, keep).withColumns({"model": F.lit("linear"), "split": F.lit("in_sample")}),
        linear.predict(lin_part, part_test, keep).withColumns({"model": F.lit("linear"), "split": F.lit("held_out")}),
        gbt.predict_boosted(tree_all, boosted_all, TREE_INPUTS, keep)
        .withColumns({"model": F.lit("boosted"), "split": F.lit("in_sample")}),
        gbt.predict_boosted(tree_part, b_test, TREE_INPUTS, keep)
        .withColumns({"model": F.lit("boosted"), "split": F.lit("held_out")}),
    ]
    union = scored[0]
    for s in scored[1:]:
        union = union.unionByName(s)
    return evaluate(union, ("model", "split")).select("model", "split", "n", "mae", "r2")


def _current_spine(spark: SparkSession, base_dir: str, cfg: ForecastConfig) -> DataFrame:
    return spine(spark, base_dir, cfg).where(F.col("is_prediction_row"))


def predicted_table_baseline(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The forecast table built from a closed-form stand-in: 38 times points per game."""
    current = _current_spine(spark, base_dir, cfg)
    return predicted_table(current.withColumn("prediction", cfg.season_length * F.col("points_per_game")))


PREDICTED_TABLE_BASELINE_SQL = with_ctes(FEATURE_CTES, """
SELECT div, team, current_points, round(38 * points_per_game) AS predicted_final_points,
  round(38 * points_per_game) - current_points AS predicted_points_remaining,
  CAST(row_number() OVER (PARTITION BY div ORDER BY 38 * points_per_game DESC NULLS LAST, team ASC NULLS LAST) AS INTEGER)
    AS predicted_position
FROM spine WHERE is_prediction_row""")


def model_comparison_baseline(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Two closed-form stand-in forecasts joined by team and ranked by the first."""
    current = _current_spine(spark, base_dir, cfg)
    projected = F.col("current_points") + F.col("last_10_ppg") * (cfg.season_length - F.col("matches_played"))
    boosted_side = current.select("div", "team", "current_points",
                                  round_half_even(projected).alias("boosted_prediction"))
    linear_side = current.select("div", "team", round_half_up(cfg.season_length * F.col("points_per_game"))
                                 .alias("linear_prediction"))
    return comparison_table(boosted_side, linear_side)


MODEL_COMPARISON_BASELINE_SQL = with_ctes(FEATURE_CTES, """,
c AS (
  SELECT div, team, current_points,
    round_even(current_points + last_10_ppg * (38 - matches_played), 0) AS boosted_prediction,
    round(38 * points_per_game)::DOUBLE AS linear_prediction
  FROM spine WHERE is_prediction_row
)
SELECT div, team,
  CAST(row_number() OVER (PARTITION BY div ORDER BY boosted_prediction DESC NULLS LAST, team ASC NULLS LAST) AS INTEGER)
    AS position,
  current_points, boosted_prediction, linear_prediction
FROM c""")


def error_metrics_baseline(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """MAE and R squared per division of the 38-times-points-per-game stand-in against final points."""
    past = spine(spark, base_dir, cfg).where(~F.col("is_prediction_row") & F.col("final_points").isNotNull())
    scored = past.withColumn("prediction", cfg.season_length * F.col("points_per_game"))
    return evaluate(scored, ("div",)).select("div", "n", "mae", "r2")


ERROR_METRICS_BASELINE_SQL = with_ctes(FEATURE_CTES, """,
p AS (
  SELECT div, final_points AS y, 38 * points_per_game AS p FROM spine
  WHERE NOT is_prediction_row AND final_points IS NOT NULL AND points_per_game IS NOT NULL
)
SELECT div, count(*) AS n, avg(abs(y - p)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2
FROM p GROUP BY div""")


def linear_fit_per_division(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT,
                            min_rows: int = 15) -> DataFrame:
    """A least-squares model per division, fitted in parallel and scored on its season in progress."""
    dm = design(spark, base_dir, cfg)
    train = training_rows(dm)
    shift = linear.centres(train, (*LINEAR_INPUTS, "final_points"))
    rows = linear.gathered(train.select("div", *LINEAR_INPUTS, "final_points"), ("div",), LINEAR_INPUTS)
    sums = linear.normal_equation_sums(rows, ("div",), LINEAR_INPUTS, "final_points", shift)
    coefficients = linear.solve_groups(sums, ("div",), len(LINEAR_INPUTS), min_rows)
    scored = linear.score_grouped(prediction_rows(dm), coefficients, ("div",), LINEAR_INPUTS, shift)
    return scored.select("div", "team", F.coalesce(F.col("training_rows"), F.lit(0)).alias("training_rows"),
                         "prediction")


def walk_forward_scores(dm: DataFrame, left_out: tuple[int | None, ...] | None = None) -> DataFrame:
    """Training rows forecast from earlier seasons only; with ``left_out``, once for every entry of it.

    Adds ``training_rows``, ``prediction`` and ``train_mean``, the mean label of the earlier seasons.
    """
    train = training_rows(dm).withColumn("start_year", season_start_year(F.col("season")))
    shift = linear.centres(train, (*LINEAR_INPUTS, "final_points"))
    sums = linear.normal_equation_sums(train, ("season", "start_year"), LINEAR_INPUTS, "final_points", shift)
    coefficients = linear.solve_walk_forward(sums, len(LINEAR_INPUTS), left_out=left_out)
    # A few models a season: they go to the rows, not the rows to them.
    scored = linear.score_grouped(train, F.broadcast(coefficients), ("season",), LINEAR_INPUTS, shift)
    return scored.where(F.col("intercept").isNotNull()).withColumn(
        "train_mean", F.col("label_mean") + F.lit(shift["final_points"]))


def season_backtest(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Walk-forward test: each completed season forecast from a fit on earlier seasons only."""
    return walk_forward_scores(design(spark, base_dir, cfg)).groupBy("season").agg(
        F.first("training_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        mae("final_points", "prediction").alias("mae"),
        mae("final_points", "train_mean").alias("baseline_mae"))


def input_importance(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """How much the error on unseen seasons rises when the forecast does without each input."""
    scored = walk_forward_scores(design(spark, base_dir, cfg), (None, *range(len(LINEAR_INPUTS))))
    errors = scored.groupBy("left_out").agg(F.count(F.lit(1)).alias("test_rows"), mae("final_points", "prediction").alias("mae"))
    # One row per model from here on.
    full = F.max(F.when(F.col("left_out").isNull(), F.col("mae"))).over(Window.partitionBy())
    name = F.array(*map(F.lit, LINEAR_INPUTS))[F.col("left_out")]
    return errors.withColumn("full_mae", full).where(F.col("left_out").isNotNull()).select(
        name.alias("input"), "test_rows", "full_mae", F.col("mae").alias("mae_without"), (F.col("mae") - F.col("full_mae")).alias("rise"))
