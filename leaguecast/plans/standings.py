"""Jobs for the staged layer, team-matches, features, labels, spine and league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, TEAM_SEASON_KEYS, ForecastConfig
from leaguecast.operators import features as feat
from leaguecast.operators.staging import COUNT_COLUMNS, ODDS_COLUMNS, staged_matches as stage, staged_odds as strict_odds
from leaguecast.operators.standings import (leader_by_matchday as leaders, league_table,
                                            order_standings, points_progression as progression_by_ranges,
                                            with_table_position)
from leaguecast.operators.team_matches import (FEATURE_MEASURES, TEAM_MATCH_MEASURES, numbered_by_ranges,
                                               staged_columns_for, team_matches as both_sides)
from leaguecast.plans.reference_sql import FEATURE_CTES, STAGED_CTES, TEAM_MATCH_CTES, round3, with_ctes
from leaguecast.sources.sinks import publish_table, publish_view, read_published
from leaguecast.sources.tables import read_raw


def load_staged(spark: SparkSession, base_dir: str, columns=None, dedupe: bool = True) -> DataFrame:
    """Staged matches of ``base_dir``, building only ``columns`` when given."""
    raw = read_raw(spark, base_dir)
    return stage(raw.match_rows, raw.season_files, columns, dedupe)


def staged_for(spark: SparkSession, base_dir: str, measures: tuple[str, ...] = (),
               carry: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Staged matches with the columns team_matches needs for ``measures``.

    ``dedupe=False`` leaves copies of a line, for callers that drop them inside
    a team-season shuffle they need anyway (``team_matches.by_team_season``).
    """
    return load_staged(spark, base_dir, staged_columns_for(measures, carry), dedupe)


STAGED_MATCHES_COLUMNS = ("file_id", "line_no", "div", "season", "match_date", "home_team",
                          "away_team", "home_goals", "away_goals", "result", "home_shots",
                          "away_shots", "home_shots_on_target", "away_shots_on_target",
                          "avg_close_home_odds", "avg_close_away_odds")


STAGED_VIEW = "staged_matches"
FEATURES_TABLE = "team_season_features"
SPINE_TABLE = "training_spine"


def staged_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, renamed match rows of the current loads: the layer later jobs read.

    The full staged layer is published as a view for SQL and later jobs; a
    strict count column holding other text than an integer fails the job.
    """
    publish_view(load_staged(spark, base_dir), STAGED_VIEW)
    raw = read_raw(spark, base_dir)
    return stage(raw.match_rows, raw.season_files, STAGED_MATCHES_COLUMNS, checked=[name for _, name in COUNT_COLUMNS]).select(
        *STAGED_MATCHES_COLUMNS)


STAGED_MATCHES_SQL = with_ctes(STAGED_CTES, "SELECT " + ", ".join(STAGED_MATCHES_COLUMNS) + " FROM staged")


def staged_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twelve odds columns of the staged matches; text that is no number stops the job."""
    raw = read_raw(spark, base_dir)
    return strict_odds(raw.match_rows, raw.season_files)


STAGED_ODDS_SQL = with_ctes(STAGED_CTES, "SELECT file_id, line_no, " + ", ".join(n for _, n in ODDS_COLUMNS) + " FROM staged")


TEAM_MATCHES_COLUMNS = ("file_id", "line_no", "is_home", "div", "season", "match_date", "team",
                        "opponent", "goals_scored", "goals_conceded", "points", "win", "draw",
                        "loss", "shots", "shots_on_target", "avg_close_win_odds")


def team_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rows per staged match, one from each side, with that side's outcome and points."""
    return both_sides(staged_for(spark, base_dir, TEAM_MATCH_MEASURES), TEAM_MATCH_MEASURES).select(*TEAM_MATCHES_COLUMNS)


TEAM_MATCHES_SQL = with_ctes(TEAM_MATCH_CTES, "SELECT " + ", ".join(TEAM_MATCHES_COLUMNS) + " FROM team_matches")


def matchday_numbers(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each team's matches numbered in date order within a season, and newest-first up to the cutoff.

    Team-seasons are split into ranges of the order, so no task holds a whole one.
    """
    numbered, _ = numbered_by_ranges(both_sides(staged_for(spark, base_dir), ()), cfg.cutoff, keep=())
    return numbered.select("file_id", "line_no", "is_home", *TEAM_SEASON_KEYS, "matchday", "recency")


MATCHDAY_NUMBERS_SQL = with_ctes(TEAM_MATCH_CTES, """
SELECT file_id, line_no, is_home, div, season, team, matchday, recency FROM numbered""")


def team_season_features(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Standings and rates of every team-season over its first ``cutoff`` matches, written as a table."""
    features = feat.team_season_features(staged_for(spark, base_dir, FEATURE_MEASURES), cfg)
    publish_table(features.select(*TEAM_SEASON_KEYS, *feat.feature_columns(cfg)), FEATURES_TABLE)
    return read_published(spark, FEATURES_TABLE)


TEAM_SEASON_FEATURES_SQL = with_ctes(FEATURE_CTES, """
SELECT div, season, team, matches_played, current_points, goals_scored, goals_conceded,
  goal_difference, wins, draws, losses, avg_goals_scored, avg_goals_conceded, points_per_game,
  avg_shots_on_target, avg_shots_on_target_against, shot_accuracy, home_points, away_points,
  last_5_ppg, last_10_ppg, avg_implied_win_prob
FROM features""")


def final_standings(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Season labels: points, goal difference and wins over all of a team's matches."""
    return feat.final_standings(staged_for(spark, base_dir), cfg)


FINAL_STANDINGS_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM final_standings")


TRAINING_SPINE_COLUMNS = ("div", "season", "team", "is_prediction_row", "matches_played",
                          "current_points", "goal_difference", "points_per_game",
                          "avg_implied_win_prob", "final_points", "final_goal_difference",
                          "final_wins")


def spine_frame(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return feat.training_spine(staged_for(spark, base_dir, FEATURE_MEASURES), cfg)


def training_spine(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Eligible team-seasons with features, the forecast flag and season labels, written as a table."""
    publish_table(spine_frame(spark, base_dir, cfg), SPINE_TABLE)
    return read_published(spark, SPINE_TABLE).select(*TRAINING_SPINE_COLUMNS)


TRAINING_SPINE_SQL = with_ctes(FEATURE_CTES, "SELECT " + ", ".join(TRAINING_SPINE_COLUMNS) + " FROM spine")


def standings_at_cutoff(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every division's table after each team's first ``cutoff`` matches, with positions."""
    features = feat.team_season_features(staged_for(spark, base_dir, FEATURE_MEASURES), cfg)
    table = with_table_position(features, "current_points", "goal_difference", "goals_scored")
    return table.select(*TEAM_SEASON_KEYS, "position", "matches_played", "current_points",
                        "goal_difference", "goals_scored", "wins", "draws", "losses")


STANDINGS_AT_CUTOFF_SQL = with_ctes(FEATURE_CTES, """
SELECT div, season, team,
  CAST(row_number() OVER (PARTITION BY div, season ORDER BY current_points DESC NULLS LAST,
       goal_difference DESC NULLS LAST, goals_scored DESC NULLS LAST, team ASC NULLS LAST) AS INTEGER) AS position,
  matches_played, current_points, goal_difference, goals_scored, wins, draws, losses
FROM features""")


def ordered_standings(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """All divisions' standings at the cutoff as one numbered list: season by season, best start first."""
    features = feat.team_season_features(staged_for(spark, base_dir, FEATURE_MEASURES), cfg)
    standings = features.select("season", "div", "team", "current_points")
    return order_standings(standings, ties=("div", "team")).select(
        F.col("place").cast("long").alias("place"), "season", "div", "team", "current_points")


ORDERED_STANDINGS_SQL = with_ctes(FEATURE_CTES, """
SELECT row_number() OVER (ORDER BY season ASC NULLS FIRST, current_points DESC, div ASC NULLS FIRST,
    team ASC NULLS FIRST) AS place, season, div, team, current_points
FROM features""")


def final_league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every division's full-season table with positions; the season in progress as it stands."""
    table = league_table(both_sides(staged_for(spark, base_dir), ()))
    return table.select(*TEAM_SEASON_KEYS, "position", "played", "points", "wins", "draws",
                        "losses", "goals_for", "goals_against", "goal_difference")


FINAL_LEAGUE_TABLE_SQL = with_ctes(TEAM_MATCH_CTES, """,
totals AS (
  SELECT div, season, team, count(*) AS played, CAST(sum(points) AS BIGINT) AS points,
    CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(loss) AS BIGINT) AS losses,
    CAST(sum(goals_scored) AS BIGINT) AS goals_for, CAST(sum(goals_conceded) AS BIGINT) AS goals_against
  FROM team_matches GROUP BY div, season, team
)
SELECT div, season, team,
  CAST(row_number() OVER (PARTITION BY div, season ORDER BY points DESC NULLS LAST,
       goals_for - goals_against DESC NULLS LAST, goals_for DESC NULLS LAST, team ASC NULLS LAST) AS INTEGER) AS position,
  played, points, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_difference
FROM totals""")


def points_progression(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Cumulative points and goal difference of every team after each of its matches."""
    return progression_by_ranges(both_sides(staged_for(spark, base_dir), ()), cfg.cutoff)


POINTS_PROGRESSION_SQL = with_ctes(TEAM_MATCH_CTES, """
SELECT div, season, team, matchday, match_date, points,
  CAST(sum(points) OVER w AS BIGINT) AS cum_points,
  CAST(sum(coalesce(goals_scored - goals_conceded, 0)) OVER w AS BIGINT) AS cum_goal_difference
FROM numbered
WINDOW w AS (PARTITION BY div, season, team ORDER BY matchday ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")


def leader_by_matchday(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Who led each division-season on points after each number of matches played."""
    progress = progression_by_ranges(both_sides(staged_for(spark, base_dir), ()), cfg.cutoff)
    return leaders(progress).select("div", "season", "matchday", "leader", "leader_points", "lead")


LEADER_BY_MATCHDAY_SQL = with_ctes(TEAM_MATCH_CTES, """,
prog AS (
  SELECT div, season, team, matchday,
    sum(points) OVER w AS cum_points,
    sum(coalesce(goals_scored - goals_conceded, 0)) OVER w AS cum_gd
  FROM numbered
  WINDOW w AS (PARTITION BY div, season, team ORDER BY matchday ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY div, season, matchday
      ORDER BY cum_points DESC, cum_gd DESC, team ASC NULLS LAST) AS rk
  FROM prog
)
SELECT div, season, matchday,
  max(CASE WHEN rk = 1 THEN team END) AS leader,
  CAST(max(CASE WHEN rk = 1 THEN cum_points END) AS BIGINT) AS leader_points,
  CAST(max(CASE WHEN rk = 1 THEN cum_points END) - coalesce(max(CASE WHEN rk = 2 THEN cum_points END),
       max(CASE WHEN rk = 1 THEN cum_points END)) AS BIGINT) AS lead
FROM ranked GROUP BY div, season, matchday""")


def features_at_every_cutoff(spark: SparkSession, base_dir: str, max_cutoff: int = 38) -> DataFrame:
    """Team-season features at every cutoff from 1 to 38 matches, for backtests at other cutoffs."""
    tm = both_sides(staged_for(spark, base_dir, ("avg_close_win_odds",)), ("avg_close_win_odds",))
    return feat.features_at_every_cutoff(tm, max_cutoff)


FEATURES_AT_EVERY_CUTOFF_SQL = with_ctes(TEAM_MATCH_CTES, f""",
cutoffs AS (SELECT CAST(range AS INTEGER) AS cutoff FROM range(1, 39)),
cut AS (
  SELECT n.*, c.cutoff, least(n.team_rows, c.cutoff) AS counted
  FROM numbered n JOIN cutoffs c ON n.matchday <= c.cutoff
)
SELECT div, season, team, cutoff, count(*) AS matches_played, CAST(sum(points) AS BIGINT) AS current_points,
  CAST(sum(goals_scored) - sum(goals_conceded) AS BIGINT) AS goal_difference,
  {round3('avg(points)')} AS points_per_game,
  {round3('avg(CASE WHEN matchday > counted - 5 THEN points END)')} AS last_5_ppg,
  {round3('avg(CASE WHEN avg_close_win_odds <> 0 THEN 1.0 / avg_close_win_odds END)')} AS avg_implied_win_prob
FROM cut GROUP BY div, season, team, cutoff""")
