"""Jobs about single matches: records and ratings before a match, its likely outcome, and the opponents still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, ForecastConfig
from leaguecast.functions.casts import season_start_year
from leaguecast.models import outcome
from leaguecast.operators import fixtures, ratings
from leaguecast.plans.reference_sql import TEAM_MATCH_CTES, with_ctes
from leaguecast.plans.standings import staged_for
from leaguecast.session import table_path
from leaguecast.sources.sinks import new_version
from leaguecast.sources.tables import read_table


def pre_match_features(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Both teams' season record before every match, for models of single matches without leakage."""
    return fixtures.pre_match_features(staged_for(spark, base_dir), cfg)


def _record_sql(side: str) -> str:
    return f"""
  SELECT m.file_id, m.line_no, count(t.team) AS {side}_played, avg(t.points) AS {side}_ppg,
    avg(t.goals_scored - t.goals_conceded) AS {side}_gd_per_game
  FROM matches m LEFT JOIN team_matches t ON t.div = m.div AND t.season = m.season AND t.team = m.{side}_team
    AND t.match_date < m.match_date
  GROUP BY m.file_id, m.line_no"""


PRE_MATCH_FEATURES_SQL = with_ctes(TEAM_MATCH_CTES, f""",
matches AS (
  SELECT * FROM staged WHERE div IS NOT NULL AND season IS NOT NULL AND match_date IS NOT NULL AND home_team <> away_team
),
home AS ({_record_sql('home')}
),
away AS ({_record_sql('away')}
)
SELECT file_id, line_no, div, season, match_date, home_team, away_team, result, home_played, home_ppg,
  home_gd_per_game, away_played, away_ppg, away_gd_per_game
FROM matches JOIN home USING (file_id, line_no) JOIN away USING (file_id, line_no)""")


def remaining_fixture_strength(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """How strong each team's remaining opponents are once it has played its first 31 matches."""
    return fixtures.remaining_fixture_strength(
        staged_for(spark, base_dir), read_table(spark, base_dir, "season_files"), cfg)


REMAINING_FIXTURE_STRENGTH_SQL = with_ctes(TEAM_MATCH_CTES, """,
kept AS (
  SELECT f.file_name, f.file_season, t.* FROM team_matches t JOIN file_season f USING (file_id)
  WHERE t.team <> t.opponent
  QUALIFY row_number() OVER (PARTITION BY f.file_name, t.team ORDER BY match_date ASC NULLS FIRST,
    is_home DESC, opponent ASC NULLS FIRST, file_id, line_no) <= 31
),
strength AS (SELECT file_name, any_value(file_season) AS season, team, avg(points) AS ppg FROM kept GROUP BY file_name, team),
meetings AS (
  SELECT a.file_name, a.team, b.team AS opponent, v.is_home, b.ppg
  FROM strength a JOIN strength b ON a.file_name = b.file_name AND a.team <> b.team, (VALUES (0), (1)) v(is_home)
),
unplayed AS (
  SELECT * FROM meetings m
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.file_name = m.file_name AND k.team = m.team
                      AND k.opponent = m.opponent AND k.is_home = m.is_home)
)
SELECT s.file_name, s.season, s.team, count(u.team) AS matches_left,
  count(*) FILTER (WHERE u.is_home = 1) AS home_left, avg(u.ppg) AS opponents_ppg
FROM strength s LEFT JOIN unplayed u ON s.file_name = u.file_name AND s.team = u.team
GROUP BY s.file_name, s.season, s.team""")


def elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team's rating within its division before and after each matchday, carried across seasons."""
    return ratings.elo_ratings(staged_for(spark, base_dir))


def match_outcome_forecast(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Chances of each outcome for every match of the current season, learned from the seasons before it.

    A match's chances rest on both sides' records and ratings before its date, and on no odds.
    """
    staged = staged_for(spark, base_dir)
    known = fixtures.pre_match_features(staged, cfg).where(
        F.col("result").isin(*outcome.OUTCOMES) & (F.col("home_played") > 0) & (F.col("away_played") > 0))
    folder = table_path(spark, f"outcome_inputs/{new_version()}")
    outcome.strength_gaps(known, ratings.rated_matches(staged)).select(
        "file_id", "line_no", "div", "season", "result", *outcome.INPUTS).write.parquet(folder)
    matches = spark.read.parquet(folder)
    before = season_start_year(F.col("season")) < season_start_year(F.lit(cfg.prediction_season))
    model = outcome.fit_outcomes(matches.where(before))
    return outcome.outcome_chances(model, matches.where(F.col("season") == cfg.prediction_season)).select(
        "file_id", "line_no", "div", "result", *outcome.CHANCES)
