"""What bookmaker odds say about matches: margins, calibration, favourites and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.config import DIV_SEASON_KEYS, TEAM_SEASON_KEYS
from leaguecast.functions.outcomes import RESULT_CODES, positive
from leaguecast.operators.reports import decided

# Odds sets of a match: (home, draw, away) staged columns.
MARKET_OPEN = ("avg_home_odds", "avg_draw_odds", "avg_away_odds")
MARKET_CLOSE = ("avg_close_home_odds", "avg_close_draw_odds", "avg_close_away_odds")
SINGLE_BOOK_OPEN = ("pinnacle_home_odds", "pinnacle_draw_odds", "pinnacle_away_odds")


def all_positive(odds: tuple[str, ...]) -> Column:
    cond = positive(F.col(odds[0]))
    for c in odds[1:]:
        cond = cond & positive(F.col(c))
    return cond


def margin(odds: tuple[str, ...]) -> Column:
    """Sum of the three implied probabilities minus one; NULL unless all odds are positive."""
    h, d, a = (F.col(c) for c in odds)
    return F.when(all_positive(odds), 1.0 / h + 1.0 / d + 1.0 / a - 1.0)


def normalised_home_probability(odds: tuple[str, ...] = MARKET_CLOSE) -> Column:
    h, d, a = (F.col(c) for c in odds)
    return (1.0 / h) / (1.0 / h + 1.0 / d + 1.0 / a)


def market_overround(staged: DataFrame) -> DataFrame:
    """Average bookmaker margin per (div, season) for three sets of odds."""
    sums = staged.groupBy(*DIV_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(margin(MARKET_OPEN)).alias("avg_margin_open"),
        F.avg(margin(MARKET_CLOSE)).alias("avg_margin_close"),
        F.avg(margin(SINGLE_BOOK_OPEN)).alias("single_book_margin_open"))
    return sums.where(F.col("avg_margin_open").isNotNull() | F.col("avg_margin_close").isNotNull()
                      | F.col("single_book_margin_open").isNotNull())


def market_calibration(staged: DataFrame, bands: int = 20) -> DataFrame:
    """Market home-win probability against the home win rate, in probability bands."""
    rows = decided(staged).where(all_positive(MARKET_CLOSE)).withColumn("q", normalised_home_probability())
    band = F.least(F.floor(F.col("q") * bands), F.lit(bands - 1)) / bands
    return rows.groupBy("div", band.alias("band")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("q").alias("mean_q"),
        F.avg((F.col("result") == "H").cast("double")).alias("home_win_rate"))


def favourite_performance(staged: DataFrame) -> DataFrame:
    """How the side with the shorter closing odds fared, per (div, season)."""
    h, a = F.col("avg_close_home_odds"), F.col("avg_close_away_odds")
    rows = decided(staged).where(positive(h) & positive(a) & (h != a))
    home_fav = h < a
    result = F.col("result")
    fav_won = (home_fav & (result == "H")) | (~home_fav & (result == "A"))
    fav_lost = (home_fav & (result == "A")) | (~home_fav & (result == "H"))
    return rows.groupBy(*DIV_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(fav_won).alias("favourite_won"),
        F.count_if(result == "D").alias("drawn"), F.count_if(fav_lost).alias("favourite_lost"),
        F.avg(home_fav.cast("double")).alias("home_favourite_share"))


def odds_movement(staged: DataFrame) -> DataFrame:
    """Move of the home win probability from pre-match to closing odds, and what followed."""
    pre, close = F.col("avg_home_odds"), F.col("avg_close_home_odds")
    rows = decided(staged).where(positive(pre) & positive(close)).withColumn("drift", 1.0 / close - 1.0 / pre)
    home_won = F.col("result") == "H"
    return rows.groupBy(*DIV_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("drift").alias("mean_drift"),
        F.count_if(F.col("drift") > 0).alias("shortened"),
        F.count_if((F.col("drift") > 0) & home_won).alias("shortened_home_wins"),
        F.count_if(F.col("drift") < 0).alias("lengthened"),
        F.count_if((F.col("drift") < 0) & home_won).alias("lengthened_home_wins"))


def expected_points_from_odds(tm: DataFrame, win: int = 3, draw: int = 1) -> DataFrame:
    """Market-expected points beside actual points per team-season.

    Each side carries its own, the draw and the opponent's closing odds, so no
    join back to the match is needed.
    """
    odds = ("avg_close_win_odds", "avg_close_draw_odds", "avg_close_lose_odds")
    rows = tm.where(F.col("result").isin(*RESULT_CODES) & all_positive(odds))
    w, d, l_ = (1.0 / F.col(c) for c in odds)
    expected = (win * w + draw * d) / (w + d + l_)
    sums = rows.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"), F.sum(expected).alias("expected_points"),
        F.sum("points").cast("long").alias("actual_points"))
    return sums.withColumn("surplus", F.col("actual_points") - F.col("expected_points"))
