"""Model fits against brute-force solutions, stored-model round trips and tree quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguecast.config import ForecastConfig
from leaguecast.models import boosted as gbt
from leaguecast.models import linear
from leaguecast.models.store import load_model, save_model
from leaguecast.operators.features import LINEAR_INPUTS, TREE_INPUTS, prediction_rows, training_rows
from leaguecast.plans import modelling


@pytest.fixture(scope="module")
def design(spark, data_root):
    return modelling.design(spark, f"{data_root}/sf0.01")


def lstsq_fitted(pdf, inputs):
    """Brute force: mean-fill, drop constant inputs, solve with numpy."""
    x = pdf[list(inputs)].astype(float)
    keep = [c for c in x.columns if x[c].notna().any() and x[c].min() != x[c].max()]
    x = x[keep].fillna(x[keep].mean())
    a = np.column_stack([np.ones(len(x)), x.values])
    y = pdf["final_points"].astype(float).values
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return a @ coef


def test_linear_fit_matches_numpy(spark, design):
    train = training_rows(design)
    model = linear.fit_linear(train, LINEAR_INPUTS)
    scored = linear.predict(model, train).toPandas().sort_values(["div", "season", "team"])
    expected = lstsq_fitted(scored, LINEAR_INPUTS)
    assert np.max(np.abs(scored["prediction"].values - expected)) < 1e-6
    assert abs((scored["final_points"] - scored["prediction"]).sum()) < 1e-6


def test_grouped_least_squares_matches_numpy_per_division(spark, design):
    train = training_rows(design)
    shift = linear.centres(train, (*LINEAR_INPUTS, "final_points"))
    sums = linear.normal_equation_sums(train, ("div",), LINEAR_INPUTS, "final_points", shift)
    coefficients = linear.solve_groups(sums, ("div",), len(LINEAR_INPUTS))
    scored = linear.score_grouped(train, coefficients, ("div",), LINEAR_INPUTS, shift).toPandas()
    for div, part in scored.groupby("div"):
        part = part.sort_values(["season", "team"])
        expected = lstsq_fitted(part, LINEAR_INPUTS)
        assert np.max(np.abs(part["prediction"].values - expected)) < 1e-4, div


def test_walk_forward_uses_only_earlier_seasons(spark, design):
    train = training_rows(design).withColumn("start_year", F.substring("season", 1, 4).cast("int"))
    shift = linear.centres(train, (*LINEAR_INPUTS, "final_points"))
    sums = linear.normal_equation_sums(train, ("season", "start_year"), LINEAR_INPUTS, "final_points", shift)
    coefficients = {r["season"]: r for r in linear.solve_walk_forward(sums, len(LINEAR_INPUTS)).collect()}
    pdf = train.toPandas()
    season = sorted(coefficients)[len(coefficients) // 2]
    earlier = pdf[pdf["start_year"] < int(season[:4])]
    assert coefficients[season]["training_rows"] == len(earlier)
    own = linear.score_grouped(train.where(F.col("season") == season), spark.createDataFrame(
        [coefficients[season]]), ("season",), LINEAR_INPUTS, shift).toPandas()
    x = earlier[list(LINEAR_INPUTS)].astype(float)
    keep = [c for c in x.columns if x[c].notna().any() and x[c].min() != x[c].max()]
    means = x[keep].mean()
    a = np.column_stack([np.ones(len(x)), x[keep].fillna(means).values])
    coef, *_ = np.linalg.lstsq(a, earlier["final_points"].astype(float).values, rcond=None)
    target = own[list(keep)].astype(float).fillna(means)
    expected = coef[0] + target.values @ coef[1:]
    assert np.max(np.abs(own["prediction"].values - expected)) < 1e-4


def test_saved_model_scores_like_the_fitted_one(spark, design):
    train = training_rows(design)
    model = linear.fit_linear(train, LINEAR_INPUTS)
    save_model(spark, model, "test_linear_round_trip")
    save_model(spark, model, "test_linear_round_trip")
    loaded = load_model(spark, "test_linear_round_trip")
    current = prediction_rows(design)
    a = linear.predict(model, current, ("div", "team")).orderBy("div", "team").collect()
    b = linear.predict(loaded, current, ("div", "team")).orderBy("div", "team").collect()
    assert len(a) == len(b) > 0
    assert all(abs(x["prediction"] - y["prediction"]) < 1e-9 for x, y in zip(a, b))


def test_constant_and_all_null_inputs_are_dropped(spark, design):
    train = training_rows(design).withColumn("matches_played", F.lit(31.0)).withColumn(
        "shot_accuracy", F.lit(None).cast("double"))
    assert "matches_played" not in linear.usable_inputs(train, LINEAR_INPUTS)
    model = linear.fit_linear(train, LINEAR_INPUTS)
    preds = [r["prediction"] for r in linear.predict(model, train).collect()]
    assert all(np.isfinite(preds))


def test_trees_beat_the_mean_and_a_single_tree(spark, data_root):
    dm = modelling.design(spark, f"{data_root}/sf0.001")
    train = modelling.boosted_training(dm).persist()
    keep = ("div", "season", "team", "final_points")
    cfg = ForecastConfig()

    def in_sample_mae(trees):
        model = gbt.fit_boosted(train, TREE_INPUTS, cfg=cfg, trees=trees)
        scored = gbt.predict_boosted(model, train, TREE_INPUTS, keep)
        return scored.agg(F.avg(F.abs(F.col("final_points") - F.col("prediction")))).first()[0], scored

    full, scored = in_sample_mae(cfg.boosted_trees)
    one, _ = in_sample_mae(1)
    mean = train.agg(F.avg("final_points")).first()[0]
    baseline = train.agg(F.avg(F.abs(F.col("final_points") - F.lit(mean)))).first()[0]
    assert full < one and full < baseline
    again, _ = in_sample_mae(cfg.boosted_trees)
    assert again == full


def test_leaving_an_input_out_equals_a_fit_without_it(spark, data_root):
    """Every model from the shared sums against numpy on the rows of earlier seasons."""
    base = f"{data_root}/sf0.01"
    found = {r["input"]: r for r in modelling.input_importance(spark, base).collect()}
    assert set(found) == set(LINEAR_INPUTS)
    backtest = modelling.season_backtest(spark, base).toPandas()
    weighted = (backtest["mae"] * backtest["test_rows"]).sum() / backtest["test_rows"].sum()
    assert all(r["full_mae"] == pytest.approx(weighted) and r["test_rows"] == backtest["test_rows"].sum() for r in found.values())
    rows = training_rows(modelling.design(spark, base)).toPandas()
    for name in ("points_per_game", "avg_implied_win_prob"):
        kept, misses = [c for c in LINEAR_INPUTS if c != name], []
        for season in backtest["season"]:
            train, test = rows[rows["season"].str[:4] < season[:4]], rows[rows["season"] == season]
            fill = train[kept].mean().fillna(0.0)
            design = lambda some: np.column_stack([np.ones(len(some)), some[kept].fillna(fill).to_numpy(float) - fill.to_numpy()])
            solution, *_ = np.linalg.lstsq(design(train), train["final_points"].to_numpy(float), rcond=1e-12)
            misses += list(np.abs(design(test) @ solution - test["final_points"].to_numpy(float)))
        assert found[name]["mae_without"] == pytest.approx(np.mean(misses), rel=1e-6)
        assert found[name]["rise"] == pytest.approx(found[name]["mae_without"] - weighted)
