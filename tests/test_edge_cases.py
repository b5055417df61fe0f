"""Edge cases of typing, scoring, ordering, rounding, filling, splitting and metrics."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leaguecast.config import ForecastConfig
from leaguecast.functions.casts import as_count, as_count_lenient, parse_match_date, season_from_code, season_code
from leaguecast.models.forecast import comparison_table, predicted_table
from leaguecast.models.impute import apply_fill, fit_median
from leaguecast.models.metrics import evaluate
from leaguecast.models.splits import auto_split, holdout_split
from leaguecast.operators import features as feat
from leaguecast.operators.loads import sanitize_headers
from leaguecast.operators.staging import staged_matches
from leaguecast.operators.team_matches import  team_matches


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_three_date_formats_give_one_date(spark):
    df = one_column(spark, ["08/08/15", "08/08/2015", "2015-08-08", "08/08/95", "31/02/2015", "8/8/15", None])
    got = [r[0] for r in df.select(parse_match_date(F.col("v"))).collect()]
    day = datetime.date(2015, 8, 8)
    assert got == [day, day, day, datetime.date(1995, 8, 8), None, None, None]


def test_lenient_away_shots(spark):
    # Made-up cell values of the kind season files hold.
    df = one_column(spark, ["12.0", "12.5", "x", "NaN", "7", None])
    assert [r[0] for r in df.select(as_count_lenient(F.col("v"))).collect()] == [12, 13, None, None, 7, None]


def test_strict_count_fails_on_text(spark):
    ok = one_column(spark, ["3", None]).select(as_count(F.col("v"))).collect()
    assert [r[0] for r in ok] == [3, None]
    with pytest.raises(PySparkException):
        one_column(spark, ["3", "x"]).select(as_count(F.col("v"), "hs")).collect()


def test_season_from_file_name(spark):
    df = one_column(spark, ["pl1516.csv", "ncl1_g0001_9394.csv", "x.csv"])
    got = [r[0] for r in df.select(season_from_code(season_code(F.col("v")))).collect()]
    assert got == ["2015/16", "1993/94", None]


def test_median_fill_uses_the_middle_mean_for_even_counts(spark):
    train = one_column(spark, [1.0, 2.0, 3.0, 4.0, None], "double").withColumnRenamed("v", "p")
    score = one_column(spark, [100.0, None], "double").withColumnRenamed("v", "p")
    fill = fit_median(train, "p")
    got = [r["f"] for r in apply_fill(train.unionByName(score), fill, "p", "f").collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 2.5, 100.0, 2.5]


def _keyed_rows(spark, n):
    return spark.createDataFrame([(f"D{i % 7}", f"{1990 + i % 30}/xx", f"T{i}") for i in range(n)],
                                 "div string, season string, team string")


def test_holdout_is_exact_and_independent_of_partitioning(spark):
    df = _keyed_rows(spark, 200)
    splits = []
    for parts in (1, 5, 13):
        out = holdout_split(df.repartition(parts))
        rows = sorted((r["team"], r["split"]) for r in out.collect())
        assert sum(1 for _, s in rows if s == "test") == 40 and len(rows) == 200
        splits.append(rows)
    assert splits[0] == splits[1] == splits[2]


def test_auto_split_policies(spark):
    assert {r["policy"] for r in auto_split(_keyed_rows(spark, 120)).collect()} == {"none"}
    big = auto_split(_keyed_rows(spark, 600)).collect()
    assert {r["policy"] for r in big} == {"fraction"} and sum(r["split"] == "eval" for r in big) == 120
    cfg = ForecastConfig(auto_split_max_fraction_rows=300, auto_split_fixed_rows=50)
    fixed = auto_split(_keyed_rows(spark, 600), cfg=cfg).collect()
    assert {r["policy"] for r in fixed} == {"fixed"} and sum(r["split"] == "eval" for r in fixed) == 50


def test_rounding_and_positions_of_the_forecast_table(spark):
    scored = spark.createDataFrame([("D", "X", 40, 52.6), ("D", "Y", 40, 53.4), ("D", "Z", 40, 52.5)],
                                   "div string, team string, current_points long, prediction double")
    rows = {r["team"]: r for r in predicted_table(scored).collect()}
    assert rows["Y"]["predicted_position"] == 1 and rows["X"]["predicted_position"] == 2
    assert rows["X"]["predicted_final_points"] == rows["Y"]["predicted_final_points"] == 53.0
    assert rows["Z"]["predicted_final_points"] == 53.0 and rows["Z"]["predicted_points_remaining"] == 13.0


def test_comparison_matches_by_key_whatever_the_row_order(spark):
    boosted = spark.createDataFrame([("D", "X", 10, 52.0), ("D", "Y", 12, 60.0)],
                                    "div string, team string, current_points long, boosted_prediction double")
    linear = spark.createDataFrame([("D", "Y", 61.0), ("D", "X", 50.0)],
                                   "div string, team string, linear_prediction double")
    rows = {r["team"]: r for r in comparison_table(boosted, linear.orderBy(F.desc("team"))).collect()}
    assert rows["X"]["linear_prediction"] == 50.0 and rows["Y"]["linear_prediction"] == 61.0
    assert rows["Y"]["position"] == 1


def test_half_even_rounding_on_the_tree_path(spark):
    row = spark.range(1).select(F.bround(F.lit(52.5), 0).alias("even"), F.round(F.lit(52.5), 0).alias("up")).first()
    assert (row["even"], row["up"]) == (52.0, 53.0)


def test_metrics_against_known_values(spark):
    df = spark.createDataFrame([("a", 1.0, 11.0), ("a", 2.0, 12.0), ("a", 3.0, 13.0), ("b", 5.0, 4.0)],
                               "g string, final_points double, prediction double")
    rows = {r["g"]: r for r in evaluate(df, ("g",)).collect()}
    assert rows["a"]["mae"] == 10.0 and abs(rows["a"]["r2"] - (-149.0)) < 1e-9
    assert rows["b"]["r2"] is None


def test_team_match_rows_are_twice_the_staged_rows_and_goal_differences_cancel(spark, data_root):
    from leaguecast.sources.tables import read_raw
    raw = read_raw(spark, f"{data_root}/sf0.001")
    staged = staged_matches(raw.match_rows, raw.season_files)
    assert team_matches(staged, ()).count() == 2 * staged.count()
    complete = staged.groupBy("div", "season").agg(
        F.count_if(F.col("home_goals").isNull() | F.col("away_goals").isNull()).alias("missing"))
    labels = feat.final_standings(staged).join(complete.where(F.col("missing") == 0), ["div", "season"])
    sums = labels.groupBy("div", "season").agg(F.sum("final_goal_difference").alias("s")).collect()
    assert sums and all(r["s"] == 0 for r in sums)
