"""Sketch estimates within their error bounds, and forecasts better than predicting the mean."""

import numpy as np
from pyspark.sql import functions as F
from leaguecast.operators.features import training_rows
from leaguecast.plans import modelling, sketches
from leaguecast.plans.standings import load_staged
from tests.compare import scale_dir


def _within_rank(values: np.ndarray, q: float, level: float, slack: float) -> bool:
    n = len(values)
    lo = np.searchsorted(values, q, side="left")
    hi = np.searchsorted(values, q, side="right")
    target = level * n
    return lo - slack * n <= target <= hi + slack * n


def test_approximate_quantiles_are_ranked_within_one_percent(spark):
    base = scale_dir("sf0.01")
    got = sketches.approx_goal_quantiles(spark, base).toPandas()
    staged = load_staged(spark, base, ("div", "home_goals", "away_goals", "avg_close_home_odds")).toPandas()
    for div, part in got.groupby("div"):
        rows = staged[staged["div"] == div]
        goals = np.sort((rows["home_goals"] + rows["away_goals"]).dropna().astype(float).values)
        odds = rows["avg_close_home_odds"]
        probs = np.sort((1.0 / odds[odds > 0]).dropna().values)
        for _, r in part.iterrows():
            if len(goals):
                assert _within_rank(goals, r["goals_q"], r["level"], 0.01)
            if len(probs):
                assert _within_rank(probs, r["prob_q"], r["level"], 0.01)


def test_approximate_median_fill_is_near_the_middle(spark):
    base = scale_dir("sf0.01")
    out = modelling.approx_median_impute(spark, base)
    fill = out.select("fill_value").distinct().collect()
    assert len(fill) == 1
    train = training_rows(modelling.design(spark, base)).select("avg_implied_win_prob").toPandas()
    values = np.sort(train["avg_implied_win_prob"].dropna().values)
    assert _within_rank(values, fill[0]["fill_value"], 0.5, 0.001)
    assert out.where(F.col("filled_win_prob").isNull()).count() == 0


def test_forecasts_beat_the_mean_on_held_out_rows(spark):
    base = scale_dir("sf0.01")
    rows = {(r["model"], r["split"]): r for r in modelling.forecast_evaluation(spark, base).collect()}
    assert set(rows) == {("linear", "in_sample"), ("linear", "held_out"), ("boosted", "in_sample"),
                         ("boosted", "held_out")}
    design = training_rows(modelling.design(spark, base))
    from leaguecast.models.splits import holdout_split
    split = holdout_split(design).toPandas()
    mean = split[split["split"] == "train"]["final_points"].mean()
    baseline = (split[split["split"] == "test"]["final_points"] - mean).abs().mean()
    for model in ("linear", "boosted"):
        assert rows[(model, "held_out")]["mae"] < baseline
        assert rows[(model, "held_out")]["n"] == int(np.ceil(0.2 * len(split)))


def test_linear_forecast_reports_its_split_and_beats_the_mean(spark):
    from leaguecast.sources.sinks import read_published
    base = scale_dir("sf0.01")
    table = modelling.linear_forecast(spark, base)
    assert table.count() > 0
    run = read_published(spark, modelling.FORECAST_RUNS_TABLE).first()
    assert run["policy"] == "fraction" and run["eval_rows"] > 0
    assert run["eval_mae"] < run["baseline_mae"]
    positions = table.groupBy("div").agg(F.count(F.lit(1)).alias("n"), F.max("predicted_position").alias("top"))
    assert positions.where(F.col("n") != F.col("top")).count() == 0
