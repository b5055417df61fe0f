"""Outcome chances on the sample tables: better than constant shares, and blind to what comes later."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaguecast.plans import fixtures
from tests.compare import scale_dir


@pytest.fixture(scope="module")
def forecast(spark):
    return {(r["file_id"], r["line_no"]): r for r in fixtures.match_outcome_forecast(spark, scale_dir("sf0.01")).collect()}


def test_chances_beat_the_shares_of_earlier_seasons(spark, forecast):
    records = fixtures.pre_match_features(spark, scale_dir("sf0.01")).where("home_played > 0 and away_played > 0 and result in ('H', 'D', 'A')")
    shares = Counter({r[0]: r[1] for r in records.where("season < '2025/26'").groupBy("result").count().collect()})
    assert len(forecast) == records.where("season = '2025/26'").count() > 500
    loss = constant = 0.0
    for r in forecast.values():
        chances = dict(zip("HDA", (r["home_win"], r["draw"], r["away_win"])))
        assert sum(chances.values()) == pytest.approx(1) and min(chances.values()) > 0
        loss -= math.log(chances[r["result"]])
        constant -= math.log(shares[r["result"]] / shares.total())
    assert loss < 0.99 * constant


def test_later_matches_change_nothing(spark, forecast, tmp_path):
    """The second half of the current season is turned into home defeats, made up for the test."""
    base = scale_dir("sf0.01")
    dates = fixtures.staged_for(spark, base).select("file_id", "line_no", "season", "match_date").where("season = '2025/26'")
    middle = dates.agg(F.percentile_approx(F.unix_date("match_date"), 0.5)).first()[0]
    later = dates.where(F.unix_date("match_date") >= middle).select("file_id", "line_no", F.lit(True).alias("later"))
    for name in ("season_files", "divisions"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = spark.read.parquet(f"{base}/match_rows.parquet").join(later, ["file_id", "line_no"], "left")
    changed = {"fthg": F.lit("0"), "ftag": F.lit("9"), "ftr": F.lit("A")}
    rows.withColumns({c: F.when(F.col("later"), v).otherwise(F.col(c)) for c, v in changed.items()}).drop("later").write.parquet(
        f"{tmp_path}/match_rows.parquet")
    again = {(r["file_id"], r["line_no"]): r for r in fixtures.match_outcome_forecast(spark, str(tmp_path)).collect()}
    early = {(r["file_id"], r["line_no"]) for r in dates.where(F.unix_date("match_date") <= middle).collect()} & set(forecast)
    assert len(early) > 200
    for key in early:
        assert again[key][4:] == pytest.approx(forecast[key][4:], abs=1e-9)
