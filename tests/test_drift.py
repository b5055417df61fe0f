"""Forecasts during a season against numpy fits on features computed at each cutoff by itself."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT
from leaguecast.operators import features as feat
from leaguecast.operators.features import LINEAR_INPUTS
from leaguecast.operators.team_matches import FEATURE_MEASURES
from leaguecast.plans import drift, standings
from tests.compare import assert_same_rows, scale_dir, spark_rows


def at_cutoff(spark, base, cutoff):
    """Labelled inputs of earlier seasons' teams with exactly ``cutoff`` matches counted."""
    cfg = replace(DEFAULT, cutoff=cutoff, min_matches=cutoff)
    spine = feat.training_spine(standings.staged_for(spark, base, FEATURE_MEASURES), cfg)
    return feat.training_rows(feat.design_matrix(spine)).where("season < '2025/26'")


def fitted(train, test):
    fill = train[list(LINEAR_INPUTS)].mean().fillna(0.0)
    design = lambda rows: np.column_stack([np.ones(len(rows)), rows[list(LINEAR_INPUTS)].fillna(fill).to_numpy(float) - fill.to_numpy()])
    solution, *_ = np.linalg.lstsq(design(train), train["final_points"].to_numpy(float), rcond=1e-10)
    return design(test) @ solution


@pytest.mark.parametrize("cutoff", [1, 7, 31])
def test_running_inputs_equal_those_at_the_cutoff(spark, cutoff):
    base = scale_dir("odd")
    expected = at_cutoff(spark, base, cutoff).drop("is_prediction_row")
    running = drift.past_inputs(spark, base, DEFAULT, 31).where(F.col("matches_played") == cutoff).select(expected.columns)
    assert_same_rows(spark_rows(running), spark_rows(expected))


def test_accuracy_equals_separate_fits(spark):
    base = scale_dir("sf0.01")
    found = {r["cutoff"]: r for r in drift.accuracy_by_cutoff(spark, base).collect()}
    assert set(found) == set(range(1, 39))
    assert found[30]["mae"] < found[10]["mae"] < found[10]["baseline_mae"]
    for cutoff in (1, 12):
        rows = at_cutoff(spark, base, cutoff).toPandas()
        misses, baseline = [], []
        for season in sorted(rows["season"].unique())[1:]:
            train, test = rows[rows["season"] < season], rows[rows["season"] == season]
            misses += list(np.abs(fitted(train, test) - test["final_points"]))
            baseline += list(np.abs(train["final_points"].mean() - test["final_points"]))
        assert (found[cutoff]["test_rows"], found[cutoff]["mae"]) == (len(misses), pytest.approx(np.mean(misses), rel=1e-6))
        assert found[cutoff]["baseline_mae"] == pytest.approx(np.mean(baseline))


def test_drift_follows_the_loads(spark):
    base = scale_dir("sf0.01")
    found = drift.forecast_drift(spark, base).toPandas()
    assert found["drift"].notna().sum() > 20 and not found.duplicated(["file_id", "div", "team"]).any()
    assert (found["matches_played"] >= found["previous_matches_played"].fillna(0)).all()
    assert np.allclose(found["drift"].dropna(), (found["forecast"] - found["previous_forecast"]).dropna())
    last = spark.read.parquet(f"{base}/season_files.parquet").where("file_name like '%2526.csv'").groupBy("file_name").agg(
        F.max_by("file_id", F.struct("loaded_at", "file_id")).alias("file_id"))
    # By the last load alone, inputs are those of the current season's features.
    some = found[found["forecast"].notna()].merge(last.toPandas(), on=["file_name", "file_id"]).head(3)
    features = feat.with_per_game_rates(feat.team_season_features(standings.staged_for(spark, base, FEATURE_MEASURES)))
    for _, row in some.iterrows():
        test = features.where((F.col("div") == row["div"]) & (F.col("team") == row["team"]) & (F.col("season") == "2025/26")).toPandas()
        train = at_cutoff(spark, base, int(row["matches_played"])).where(F.col("div") == row["div"]).toPandas()
        assert len(train) >= 60 and fitted(train, test)[0] == pytest.approx(row["forecast"], rel=1e-6)
    assert len(some) == 3


def test_equal_loads_do_not_drift(spark, tmp_path):
    """Every current file is loaded once more, made up for the test, with the lines it had."""
    base = scale_dir("sf0.01")
    files, rows = [spark.read.parquet(f"{base}/{t}.parquet") for t in ("season_files", "match_rows")]
    newest = files.where("file_name like '%2526.csv'").groupBy("file_name").agg(
        F.max_by(F.struct(*files.columns), F.struct("loaded_at", "file_id")).alias("load")).select("load.*")
    again = newest.withColumns({"file_id": F.col("file_id") + 10**9, "loaded_at": F.col("loaded_at") + F.expr("interval 1 day")})
    files.unionByName(again).write.parquet(f"{tmp_path}/season_files.parquet")
    copies = rows.join(newest.select("file_id"), "file_id", "left_semi").withColumn("file_id", F.col("file_id") + 10**9)
    rows.unionByName(copies).write.parquet(f"{tmp_path}/match_rows.parquet")
    spark.read.parquet(f"{base}/divisions.parquet").write.parquet(f"{tmp_path}/divisions.parquet")
    found = drift.forecast_drift(spark, str(tmp_path)).where(F.col("file_id") >= 10**9)
    assert [r[0] for r in found.where("forecast is not null").select("drift").distinct().collect()] == [0.0]
