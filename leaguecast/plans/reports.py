"""Jobs for season reports: records, splits, runs, discipline, schedules and divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, ForecastConfig
from leaguecast.operators import features as feat
from leaguecast.operators import reports
from leaguecast.operators.staging import staged_matches
from leaguecast.operators.team_matches import team_matches
from leaguecast.plans.reference_sql import FEATURE_CTES, STAGED_CTES, TEAM_MATCH_CTES, with_ctes
from leaguecast.plans.standings import load_staged, staged_for
from leaguecast.sources.tables import read_raw


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time record between every pair of teams that met, within a division."""
    staged = load_staged(spark, base_dir, ("div", "home_team", "away_team", "result", "home_goals", "away_goals"))
    return reports.head_to_head(staged)


HEAD_TO_HEAD_SQL = with_ctes(STAGED_CTES, """
SELECT div, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
  count(*) AS played,
  count(*) FILTER (WHERE (home_team < away_team AND result = 'H') OR (NOT home_team < away_team AND result = 'A')) AS a_wins,
  count(*) FILTER (WHERE result = 'D') AS draws,
  count(*) FILTER (WHERE (home_team < away_team AND result = 'A') OR (NOT home_team < away_team AND result = 'H')) AS b_wins,
  CAST(sum(CASE WHEN home_team < away_team THEN home_goals ELSE away_goals END) AS BIGINT) AS a_goals,
  CAST(sum(CASE WHEN home_team < away_team THEN away_goals ELSE home_goals END) AS BIGINT) AS b_goals
FROM staged WHERE home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY 1, 2, 3""")


def home_advantage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home and away outcome shares and scoring per division and season."""
    staged = load_staged(spark, base_dir, ("div", "season", "result", "home_goals", "away_goals"))
    return reports.home_advantage(staged)


HOME_ADVANTAGE_SQL = with_ctes(STAGED_CTES, """
SELECT div, season, count(*) AS matches,
  avg(CASE WHEN result = 'H' THEN 1.0 ELSE 0.0 END)::DOUBLE AS home_win_share,
  avg(CASE WHEN result = 'D' THEN 1.0 ELSE 0.0 END)::DOUBLE AS draw_share,
  avg(CASE WHEN result = 'A' THEN 1.0 ELSE 0.0 END)::DOUBLE AS away_win_share,
  avg(home_goals) AS avg_home_goals, avg(away_goals) AS avg_away_goals,
  avg(CASE WHEN result = 'H' THEN 3 WHEN result = 'D' THEN 1 ELSE 0 END) AS home_points_per_match
FROM staged WHERE result IN ('H', 'D', 'A') GROUP BY div, season""")


def unbeaten_runs(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Longest runs without defeat and without a win per team and season."""
    return reports.unbeaten_runs(team_matches(staged_for(spark, base_dir), ()), cfg.cutoff)


UNBEATEN_RUNS_SQL = with_ctes(TEAM_MATCH_CTES, """,
flags AS (
  SELECT div, season, team, matchday, (win = 1 OR draw = 1) AS u, (win = 0) AS w,
    coalesce(max(CASE WHEN NOT (win = 1 OR draw = 1) THEN matchday END) OVER run, 0) AS u_break,
    coalesce(max(CASE WHEN NOT (win = 0) THEN matchday END) OVER run, 0) AS w_break
  FROM numbered
  WINDOW run AS (PARTITION BY div, season, team ORDER BY matchday ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lens AS (
  SELECT div, season, team, matchday,
    CASE WHEN u THEN matchday - u_break ELSE 0 END AS ul, CASE WHEN w THEN matchday - w_break ELSE 0 END AS wl
  FROM flags
),
best AS (
  SELECT div, season, team, max(ul) AS longest_unbeaten, max(wl) AS longest_winless FROM lens GROUP BY ALL
)
SELECT b.div, b.season, b.team, CAST(b.longest_unbeaten AS INTEGER) AS longest_unbeaten,
  CAST(CASE WHEN b.longest_unbeaten > 0 THEN (
    SELECT min(l.matchday) - b.longest_unbeaten + 1 FROM lens l
    WHERE l.div IS NOT DISTINCT FROM b.div AND l.season IS NOT DISTINCT FROM b.season
      AND l.team IS NOT DISTINCT FROM b.team AND l.ul = b.longest_unbeaten) END AS INTEGER) AS unbeaten_start,
  CAST(b.longest_winless AS INTEGER) AS longest_winless
FROM best b""")


def halftime_turnarounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points won from behind and dropped from ahead at half time, per team and season."""
    measures = ("ht_goals_scored", "ht_goals_conceded")
    tm = team_matches(staged_for(spark, base_dir, measures), measures, carry=("result",))
    return reports.halftime_turnarounds(tm)


HALFTIME_TURNAROUNDS_SQL = with_ctes(TEAM_MATCH_CTES, """
SELECT div, season, team,
  count(*) FILTER (WHERE ht_goals_scored < ht_goals_conceded) AS behind_at_half,
  CAST(coalesce(sum(points) FILTER (WHERE ht_goals_scored < ht_goals_conceded), 0) AS BIGINT) AS points_from_behind,
  count(*) FILTER (WHERE ht_goals_scored > ht_goals_conceded) AS ahead_at_half,
  CAST(coalesce(sum(3 - points) FILTER (WHERE ht_goals_scored > ht_goals_conceded), 0) AS BIGINT) AS points_dropped_from_ahead
FROM team_matches
WHERE ht_goals_scored IS NOT NULL AND ht_goals_conceded IS NOT NULL AND result IN ('H', 'D', 'A')
GROUP BY div, season, team""")


def season_over_season(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Change in final points and goal difference from the team's previous season in the division."""
    return reports.season_over_season(feat.final_standings(staged_for(spark, base_dir), cfg),
                                      cfg.prediction_season)


SEASON_OVER_SEASON_SQL = with_ctes(FEATURE_CTES, """,
prev AS (
  SELECT *, lag(season) OVER w AS previous_season, lag(final_points) OVER w AS pp,
    lag(final_goal_difference) OVER w AS pg
  FROM final_standings WHERE season IS DISTINCT FROM '2025/26'
  WINDOW w AS (PARTITION BY div, team ORDER BY CAST(substr(season, 1, 4) AS INTEGER), season)
)
SELECT div, season, team, previous_season, final_points - pp AS points_change,
  final_goal_difference - pg AS goal_difference_change
FROM prev WHERE previous_season IS NOT NULL""")


def shot_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals per shot and per shot on target, for and against, per team and season."""
    measures = ("shots", "shots_against", "shots_on_target", "shots_on_target_against")
    return reports.shot_conversion(team_matches(staged_for(spark, base_dir, measures), measures))


SHOT_CONVERSION_SQL = with_ctes(TEAM_MATCH_CTES, """
SELECT div, season, team, count(*) AS matches,
  sum(goals_scored)::DOUBLE / nullif(sum(shots), 0) AS conversion,
  sum(goals_scored)::DOUBLE / nullif(sum(shots_on_target), 0) AS on_target_conversion,
  1 - sum(goals_conceded)::DOUBLE / nullif(sum(shots_on_target_against), 0) AS save_rate
FROM team_matches
WHERE goals_scored IS NOT NULL AND goals_conceded IS NOT NULL AND shots IS NOT NULL
  AND shots_against IS NOT NULL AND shots_on_target IS NOT NULL AND shots_on_target_against IS NOT NULL
GROUP BY div, season, team""")


def scoreline_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each full-time score occurs per division, scores above 5 grouped at 5."""
    return reports.scoreline_distribution(load_staged(spark, base_dir, ("div", "home_goals", "away_goals")))


SCORELINE_DISTRIBUTION_SQL = with_ctes(STAGED_CTES, """,
counts AS (
  SELECT div, least(home_goals, 5) AS home_goals, least(away_goals, 5) AS away_goals, count(*) AS matches
  FROM staged WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL GROUP BY ALL
)
SELECT div, home_goals, away_goals, matches, matches / sum(matches) OVER (PARTITION BY div) AS share FROM counts""")


def division_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per division: name, seasons and teams covered, matches loaded."""
    raw = read_raw(spark, base_dir)
    staged = staged_matches(raw.match_rows, raw.season_files, ("div", "season", "home_team", "away_team"))
    return reports.division_summary(raw.divisions, staged)


DIVISION_SUMMARY_SQL = with_ctes(STAGED_CTES, """,
per_div AS (
  SELECT div, min(season) AS first_season, max(season) AS last_season, count(DISTINCT season) AS seasons,
    count(*) AS matches FROM staged GROUP BY div
),
teams AS (
  SELECT div, count(DISTINCT team) AS teams FROM (
    SELECT div, home_team AS team FROM staged UNION ALL SELECT div, away_team FROM staged) GROUP BY div
)
SELECT d.div, d.name, d.country, d.tier, p.first_season, p.last_season,
  CAST(coalesce(p.seasons, 0) AS BIGINT) AS seasons, CAST(coalesce(t.teams, 0) AS BIGINT) AS teams,
  CAST(coalesce(p.matches, 0) AS BIGINT) AS matches
FROM divisions d LEFT JOIN per_div p USING (div) LEFT JOIN teams t USING (div)""")


def defensive_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sheets and matches without scoring per team and season."""
    return reports.defensive_record(team_matches(staged_for(spark, base_dir), ()))


DEFENSIVE_RECORD_SQL = with_ctes(TEAM_MATCH_CTES, """
SELECT div, season, team, count(*) AS matches,
  count(*) FILTER (WHERE goals_conceded = 0) AS clean_sheets,
  count(*) FILTER (WHERE goals_scored = 0) AS failed_to_score,
  count(*) FILTER (WHERE goals_scored > 0 AND goals_conceded > 0) AS both_scored
FROM team_matches GROUP BY div, season, team""")


def discipline_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards, fouls and corners for and against per team and season."""
    measures = ("yellow_cards", "red_cards", "fouls", "corners", "corners_against")
    return reports.discipline_table(team_matches(staged_for(spark, base_dir, measures), measures))


DISCIPLINE_TABLE_SQL = with_ctes(TEAM_MATCH_CTES, """
SELECT div, season, team, count(*) AS matches,
  CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards, CAST(sum(red_cards) AS BIGINT) AS red_cards,
  CAST(sum(fouls) AS BIGINT) AS fouls, CAST(sum(corners) AS BIGINT) AS corners,
  CAST(sum(corners_against) AS BIGINT) AS corners_against, avg(fouls) AS avg_fouls,
  CAST(sum(yellow_cards) + 3 * sum(red_cards) AS BIGINT) AS discipline_points
FROM team_matches GROUP BY div, season, team""")


def kickoff_time_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home results and goals by kick-off time per division."""
    staged = load_staged(spark, base_dir, ("div", "time", "result", "home_goals", "away_goals"))
    return reports.kickoff_time_effects(staged)


KICKOFF_TIME_EFFECTS_SQL = with_ctes(STAGED_CTES, """
SELECT div, trim(time) AS kickoff, count(*) AS matches,
  avg(CASE WHEN result = 'H' THEN 1.0 ELSE 0.0 END)::DOUBLE AS home_win_share,
  avg(home_goals + away_goals) AS avg_goals
FROM staged WHERE time IS NOT NULL AND trim(time) <> '' AND result IN ('H', 'D', 'A')
GROUP BY div, trim(time)""")


def team_history_depth(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Earlier seasons of each team in its division, marking newcomers without a baseline."""
    return reports.team_history_depth(feat.final_standings(staged_for(spark, base_dir), cfg))


TEAM_HISTORY_DEPTH_SQL = with_ctes(FEATURE_CTES, """
SELECT div, season, team, count(*) OVER w AS prior_seasons, count(*) OVER w = 0 AS newcomer,
  avg(final_points) OVER w AS prior_avg_points
FROM final_standings WHERE season IS NOT NULL
WINDOW w AS (PARTITION BY div, team ORDER BY CAST(substr(season, 1, 4) AS INTEGER)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")


def referee_card_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and cards per referee and division, names matched regardless of case and spacing."""
    staged = load_staged(spark, base_dir, ("div", "referee", "home_yellow_cards", "away_yellow_cards",
                                           "home_red_cards", "away_red_cards"))
    return reports.referee_card_rates(staged)


REFEREE_CARD_RATES_SQL = with_ctes(STAGED_CTES, r""",
named AS (
  SELECT *, nullif(trim(lower(regexp_replace(trim(referee), '\s+', ' ', 'g'))), '') AS ref FROM staged
)
SELECT ref AS referee, div, count(*) AS matches, avg(home_yellow_cards + away_yellow_cards) AS avg_yellow,
  CAST(CASE WHEN count(home_red_cards) + count(away_red_cards) > 0
       THEN coalesce(sum(home_red_cards), 0) + coalesce(sum(away_red_cards), 0) END AS BIGINT) AS red_cards
FROM named WHERE ref IS NOT NULL GROUP BY ref, div""")


def schedule_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impossible or suspicious fixtures in the current loads, one row per problem."""
    staged = load_staged(spark, base_dir, ("div", "season", "match_date", "home_team", "away_team"))
    return reports.schedule_integrity(staged)


SCHEDULE_INTEGRITY_SQL = with_ctes(STAGED_CTES, """,
both_known AS (SELECT * FROM staged WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
sides AS (
  SELECT div, season, match_date, home_team, away_team, home_team AS team FROM both_known
  UNION ALL
  SELECT div, season, match_date, home_team, away_team, away_team FROM both_known WHERE away_team <> home_team
),
rows_per_team AS (SELECT div, season, team, count(*) AS n FROM sides GROUP BY ALL),
teams AS (SELECT div, season, count(*) AS k FROM rows_per_team GROUP BY ALL),
problems AS (
  SELECT 'self_play' AS "check", div, season, home_team AS team, coalesce(strftime(match_date, '%Y-%m-%d'), 'null') AS detail
  FROM both_known WHERE home_team = away_team
  UNION ALL
  SELECT 'double_booked', div, season, team, strftime(match_date, '%Y-%m-%d')
  FROM sides WHERE match_date IS NOT NULL GROUP BY div, season, team, match_date
  HAVING count(DISTINCT (home_team, away_team)) >= 2
  UNION ALL
  SELECT 'repeat_fixture', div, season, home_team, away_team FROM both_known
  GROUP BY div, season, home_team, away_team HAVING count(*) > 1
  UNION ALL
  SELECT 'too_many', r.div, r.season, r.team, CAST(r.n AS VARCHAR)
  FROM rows_per_team r JOIN teams t ON r.div IS NOT DISTINCT FROM t.div AND r.season IS NOT DISTINCT FROM t.season
  WHERE r.n > 2 * (t.k - 1)
)
SELECT DISTINCT * FROM problems""")


def current_form_table(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT,
                       last: int = 6) -> DataFrame:
    """Form table of the season in progress: points from each team's six latest matches."""
    staged = staged_for(spark, base_dir).where(F.col("season") == cfg.prediction_season)
    return reports.current_form_table(team_matches(staged, ()), last)


CURRENT_FORM_TABLE_SQL = with_ctes(TEAM_MATCH_CTES, """,
recent AS (
  SELECT * FROM numbered WHERE season = '2025/26' AND team_rows - matchday < 6
),
form AS (
  SELECT div, team, CAST(sum(points) AS BIGINT) AS form_points,
    string_agg(CASE WHEN win = 1 THEN 'W' WHEN draw = 1 THEN 'D' WHEN loss = 1 THEN 'L' ELSE '?' END, ''
               ORDER BY matchday) AS form_string
  FROM recent GROUP BY div, team
)
SELECT div, team, form_points, form_string,
  CAST(row_number() OVER (PARTITION BY div ORDER BY form_points DESC, team ASC NULLS LAST) AS INTEGER) AS form_position
FROM form""")


def referee_home_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home win share and cards per referee, set against the division's own home win share."""
    staged = load_staged(spark, base_dir, ("div", "referee", "result", "home_yellow_cards", "away_yellow_cards"))
    return reports.referee_home_bias(staged)


REFEREE_HOME_BIAS_SQL = with_ctes(STAGED_CTES, r""",
decided AS (
  SELECT *, nullif(trim(lower(regexp_replace(trim(referee), '\s+', ' ', 'g'))), '') AS ref,
    CASE WHEN result = 'H' THEN 1.0 ELSE 0.0 END AS hw
  FROM staged WHERE result IN ('H', 'D', 'A')
),
per_div AS (SELECT div, avg(hw)::DOUBLE AS division_home_win_share FROM decided GROUP BY div),
per_ref AS (
  SELECT ref AS referee, div, count(*) AS matches, avg(hw)::DOUBLE AS home_win_share,
    avg(home_yellow_cards) AS avg_home_yellow, avg(away_yellow_cards) AS avg_away_yellow
  FROM decided WHERE ref IS NOT NULL GROUP BY ref, div
)
SELECT r.referee, r.div, r.matches, r.home_win_share, d.division_home_win_share,
  r.home_win_share - d.division_home_win_share AS home_win_share_gap, r.avg_home_yellow, r.avg_away_yellow
FROM per_ref r JOIN per_div d ON r.div IS NOT DISTINCT FROM d.div""")


def rolling_venue_form(spark: SparkSession, base_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each team's points per match over its last five home, or away, matches after every match."""
    return reports.rolling_venue_form(team_matches(staged_for(spark, base_dir), ()), cfg.cutoff)


ROLLING_VENUE_FORM_SQL = with_ctes(TEAM_MATCH_CTES, """
SELECT div, season, team, matchday, is_home, points,
  count(*) OVER w AS venue_matches, avg(points) OVER w AS venue_ppg
FROM numbered
WINDOW w AS (PARTITION BY div, season, team, is_home ORDER BY matchday ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""")
