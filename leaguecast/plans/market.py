"""Jobs on market odds: margins, calibration, favourites, drift and expected points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguecast.operators import market
from leaguecast.operators.team_matches import team_matches
from leaguecast.plans.reference_sql import STAGED_CTES, with_ctes
from leaguecast.plans.standings import load_staged, staged_for


def market_overround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookmaker margin per division and season, for opening, closing and single-book odds."""
    cols = ("div", "season", *market.MARKET_OPEN, *market.MARKET_CLOSE, *market.SINGLE_BOOK_OPEN)
    return market.market_overround(load_staged(spark, base_dir, cols))


def _margin_sql(h: str, d: str, a: str) -> str:
    return f"CASE WHEN {h} > 0 AND {d} > 0 AND {a} > 0 THEN 1.0 / {h} + 1.0 / {d} + 1.0 / {a} - 1.0 END"


MARKET_OVERROUND_SQL = with_ctes(STAGED_CTES, f""",
m AS (
  SELECT div, season, count(*) AS matches,
    avg({_margin_sql('avg_home_odds', 'avg_draw_odds', 'avg_away_odds')}) AS avg_margin_open,
    avg({_margin_sql('avg_close_home_odds', 'avg_close_draw_odds', 'avg_close_away_odds')}) AS avg_margin_close,
    avg({_margin_sql('pinnacle_home_odds', 'pinnacle_draw_odds', 'pinnacle_away_odds')}) AS single_book_margin_open
  FROM staged GROUP BY div, season
)
SELECT * FROM m
WHERE avg_margin_open IS NOT NULL OR avg_margin_close IS NOT NULL OR single_book_margin_open IS NOT NULL""")


def market_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market-implied home-win probability against the home win rate, in 0.05 bands."""
    return market.market_calibration(load_staged(spark, base_dir, ("div", "result", *market.MARKET_CLOSE)))


MARKET_CALIBRATION_SQL = with_ctes(STAGED_CTES, """,
q AS (
  SELECT div, result, (1.0 / avg_close_home_odds) / (1.0 / avg_close_home_odds + 1.0 / avg_close_draw_odds
         + 1.0 / avg_close_away_odds) AS q
  FROM staged WHERE result IN ('H', 'D', 'A') AND avg_close_home_odds > 0 AND avg_close_draw_odds > 0
    AND avg_close_away_odds > 0
)
SELECT div, least(floor(q * 20), 19) / 20 AS band, count(*) AS matches, avg(q) AS mean_q,
  avg(CASE WHEN result = 'H' THEN 1.0 ELSE 0.0 END)::DOUBLE AS home_win_rate
FROM q GROUP BY div, least(floor(q * 20), 19) / 20""")


def favourite_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the market favourite won, drew or lost, per division and season."""
    cols = ("div", "season", "result", "avg_close_home_odds", "avg_close_away_odds")
    return market.favourite_performance(load_staged(spark, base_dir, cols))


FAVOURITE_PERFORMANCE_SQL = with_ctes(STAGED_CTES, """,
f AS (
  SELECT div, season, result, avg_close_home_odds < avg_close_away_odds AS home_fav FROM staged
  WHERE result IN ('H', 'D', 'A') AND avg_close_home_odds > 0 AND avg_close_away_odds > 0
    AND avg_close_home_odds <> avg_close_away_odds
)
SELECT div, season, count(*) AS matches,
  count(*) FILTER (WHERE (home_fav AND result = 'H') OR (NOT home_fav AND result = 'A')) AS favourite_won,
  count(*) FILTER (WHERE result = 'D') AS drawn,
  count(*) FILTER (WHERE (home_fav AND result = 'A') OR (NOT home_fav AND result = 'H')) AS favourite_lost,
  avg(CASE WHEN home_fav THEN 1.0 ELSE 0.0 END)::DOUBLE AS home_favourite_share
FROM f GROUP BY div, season""")


def odds_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the home odds moved from pre-match to close, and whether the move pointed to the result."""
    cols = ("div", "season", "result", "avg_home_odds", "avg_close_home_odds")
    return market.odds_movement(load_staged(spark, base_dir, cols))


ODDS_MOVEMENT_SQL = with_ctes(STAGED_CTES, """,
d AS (
  SELECT div, season, result, 1.0 / avg_close_home_odds - 1.0 / avg_home_odds AS drift FROM staged
  WHERE result IN ('H', 'D', 'A') AND avg_home_odds > 0 AND avg_close_home_odds > 0
)
SELECT div, season, count(*) AS matches, avg(drift) AS mean_drift,
  count(*) FILTER (WHERE drift > 0) AS shortened,
  count(*) FILTER (WHERE drift > 0 AND result = 'H') AS shortened_home_wins,
  count(*) FILTER (WHERE drift < 0) AS lengthened,
  count(*) FILTER (WHERE drift < 0 AND result = 'H') AS lengthened_home_wins
FROM d GROUP BY div, season""")


def expected_points_from_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market-expected against actual points per team and season."""
    measures = ("avg_close_win_odds", "avg_close_draw_odds", "avg_close_lose_odds")
    tm = team_matches(staged_for(spark, base_dir, measures), measures, carry=("result",))
    return market.expected_points_from_odds(tm)


EXPECTED_POINTS_FROM_ODDS_SQL = with_ctes(STAGED_CTES, """,
sides AS (
  SELECT div, season, home_team AS team, result,
    CASE WHEN result = 'H' THEN 3 WHEN result = 'D' THEN 1 ELSE 0 END AS points,
    avg_close_home_odds AS w, avg_close_draw_odds AS d, avg_close_away_odds AS l FROM staged
  UNION ALL
  SELECT div, season, away_team, result,
    CASE WHEN result = 'A' THEN 3 WHEN result = 'D' THEN 1 ELSE 0 END,
    avg_close_away_odds, avg_close_draw_odds, avg_close_home_odds FROM staged
),
e AS (
  SELECT div, season, team, points, (3 * (1.0 / w) + 1.0 / d) / (1.0 / w + 1.0 / d + 1.0 / l) AS xp
  FROM sides WHERE result IN ('H', 'D', 'A') AND w > 0 AND d > 0 AND l > 0
)
SELECT div, season, team, count(*) AS matches, sum(xp) AS expected_points,
  CAST(sum(points) AS BIGINT) AS actual_points, sum(points) - sum(xp) AS surplus
FROM e GROUP BY div, season, team""")
