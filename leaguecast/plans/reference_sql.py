"""SQL building blocks shared by the reference queries of the jobs.

They restate the staging and team-match rules in DuckDB over views named
``match_rows``, ``season_files`` and ``divisions``. Rounded doubles go through
text to a decimal so that halves round up exactly as the Spark jobs round them.
"""

from __future__ import annotations


def round3(expr: str) -> str:
    """Half-up rounding to 3 places of a double, through its shortest decimal text."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE)"


def as_double(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE)"


# Current loads, each line once, typed: the staged match table.
STAGED_CTES = r"""
latest_load AS (
  SELECT file_id, file_name FROM (
    SELECT file_id, file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, file_id DESC) AS rn
    FROM season_files) WHERE rn = 1
),
file_season AS (
  SELECT file_id, file_name, code AS season_code,
         CASE WHEN code <> '' THEN
           (CASE WHEN CAST(substr(code, 1, 2) AS INTEGER) >= 50 THEN '19' ELSE '20' END)
           || substr(code, 1, 2) || '/' || substr(code, 3, 2) END AS file_season
  FROM (SELECT file_id, file_name, regexp_extract(file_name, '(\d{4})\.csv$', 1) AS code
        FROM season_files)
),
current_rows AS (
  SELECT DISTINCT m.*, fs.file_season
  FROM match_rows m JOIN latest_load USING (file_id) JOIN file_season fs USING (file_id)
),
staged AS (
  SELECT file_id, line_no, div, coalesce(season, file_season) AS season,
    CAST(CASE
      WHEN regexp_full_match(date, '\d\d/\d\d/\d\d\d\d') THEN try_strptime(date, '%d/%m/%Y')
      WHEN regexp_full_match(date, '\d\d\d\d-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
      WHEN regexp_full_match(date, '\d\d/\d\d/\d\d') THEN try_strptime(
        substr(date, 1, 6) || (CASE WHEN CAST(substr(date, 7, 2) AS INTEGER) >= 50 THEN '19' ELSE '20' END)
        || substr(date, 7, 2), '%d/%m/%Y')
    END AS DATE) AS match_date,
    time, home_team, away_team,
    CAST(fthg AS BIGINT) AS home_goals, CAST(ftag AS BIGINT) AS away_goals, ftr AS result,
    CAST(hthg AS BIGINT) AS ht_home_goals, CAST(htag AS BIGINT) AS ht_away_goals, htr AS ht_result,
    referee,
    CAST(hs AS BIGINT) AS home_shots,
    CASE WHEN regexp_full_match(as_, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
         THEN CAST(round(CAST(trim(as_) AS DOUBLE)) AS BIGINT) END AS away_shots,
    CAST(hst AS BIGINT) AS home_shots_on_target, CAST(ast AS BIGINT) AS away_shots_on_target,
    CAST(hc AS BIGINT) AS home_corners, CAST(ac AS BIGINT) AS away_corners,
    CAST(hf AS BIGINT) AS home_fouls, CAST(af AS BIGINT) AS away_fouls,
    CAST(hy AS BIGINT) AS home_yellow_cards, CAST(ay AS BIGINT) AS away_yellow_cards,
    CAST(hr AS BIGINT) AS home_red_cards, CAST(ar AS BIGINT) AS away_red_cards,
    TRY_CAST(psh AS DOUBLE) AS pinnacle_home_odds, TRY_CAST(psd AS DOUBLE) AS pinnacle_draw_odds,
    TRY_CAST(psa AS DOUBLE) AS pinnacle_away_odds,
    TRY_CAST(avgh AS DOUBLE) AS avg_home_odds, TRY_CAST(avgd AS DOUBLE) AS avg_draw_odds,
    TRY_CAST(avga AS DOUBLE) AS avg_away_odds,
    TRY_CAST(psch AS DOUBLE) AS pinnacle_close_home_odds, TRY_CAST(pscd AS DOUBLE) AS pinnacle_close_draw_odds,
    TRY_CAST(psca AS DOUBLE) AS pinnacle_close_away_odds,
    TRY_CAST(avgch AS DOUBLE) AS avg_close_home_odds, TRY_CAST(avgcd AS DOUBLE) AS avg_close_draw_odds,
    TRY_CAST(avgca AS DOUBLE) AS avg_close_away_odds
  FROM current_rows
  WHERE NOT (div IS NULL AND home_team IS NULL AND away_team IS NULL)
)"""


def _side(home: bool) -> str:
    own, other = ("home", "away") if home else ("away", "home")
    win, lose = ("H", "A") if home else ("A", "H")
    return f"""
  SELECT file_id, line_no, {1 if home else 0} AS is_home, div, season, match_date,
    {own}_team AS team, {other}_team AS opponent,
    {own}_goals AS goals_scored, {other}_goals AS goals_conceded,
    CASE WHEN result = '{win}' THEN 3 WHEN result = 'D' THEN 1 ELSE 0 END AS points,
    CASE WHEN result = '{win}' THEN 1 ELSE 0 END AS win,
    CASE WHEN result = 'D' THEN 1 ELSE 0 END AS draw,
    CASE WHEN result = '{lose}' THEN 1 ELSE 0 END AS loss,
    {own}_shots AS shots, {other}_shots AS shots_against,
    {own}_shots_on_target AS shots_on_target, {other}_shots_on_target AS shots_on_target_against,
    {own}_corners AS corners, {other}_corners AS corners_against,
    {own}_fouls AS fouls, {other}_fouls AS fouls_against,
    {own}_yellow_cards AS yellow_cards, {own}_red_cards AS red_cards,
    ht_{own}_goals AS ht_goals_scored, ht_{other}_goals AS ht_goals_conceded,
    pinnacle_{own}_odds AS win_odds, avg_close_{own}_odds AS avg_close_win_odds,
    result
  FROM staged"""


# Both sides of every staged match, numbered by matchday, with recency up to 31.
TEAM_MATCH_CTES = STAGED_CTES + f""",
team_matches AS ({_side(True)}
  UNION ALL{_side(False)}
),
numbered_all AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY div, season, team ORDER BY match_date ASC NULLS FIRST,
             is_home DESC, opponent ASC NULLS FIRST, file_id, line_no) AS INTEGER) AS matchday,
         count(*) OVER (PARTITION BY div, season, team) AS team_rows
  FROM team_matches
),
numbered AS (
  SELECT *, CAST(CASE WHEN matchday <= 31 THEN least(team_rows, 31) - matchday + 1 END AS INTEGER) AS recency
  FROM numbered_all
)"""


def _avg3(col: str, where: str = "TRUE") -> str:
    return round3(f"avg(CASE WHEN {where} THEN {col} END)")


# Team-season features over each team's first 31 matches.
FEATURE_CTES = TEAM_MATCH_CTES + f""",
features AS (
  SELECT div, season, team,
    count(*) AS matches_played,
    CAST(sum(points) AS BIGINT) AS current_points,
    CAST(sum(goals_scored) AS BIGINT) AS goals_scored,
    CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded,
    CAST(sum(goals_scored) - sum(goals_conceded) AS BIGINT) AS goal_difference,
    CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(loss) AS BIGINT) AS losses,
    {_avg3('goals_scored')} AS avg_goals_scored,
    {_avg3('goals_conceded')} AS avg_goals_conceded,
    {_avg3('points')} AS points_per_game,
    {_avg3('shots_on_target')} AS avg_shots_on_target,
    {_avg3('shots_on_target_against')} AS avg_shots_on_target_against,
    {round3('CAST(sum(shots_on_target) AS DOUBLE) / nullif(sum(shots), 0)')} AS shot_accuracy,
    CAST(sum(CASE WHEN is_home = 1 THEN points ELSE 0 END) AS BIGINT) AS home_points,
    CAST(sum(CASE WHEN is_home = 0 THEN points ELSE 0 END) AS BIGINT) AS away_points,
    {_avg3('points', 'recency <= 5')} AS last_5_ppg,
    {_avg3('points', 'recency <= 10')} AS last_10_ppg,
    {_avg3('1.0 / avg_close_win_odds', 'avg_close_win_odds <> 0')} AS avg_implied_win_prob
  FROM numbered WHERE matchday <= 31
  GROUP BY div, season, team
),
final_standings AS (
  SELECT div, season, team,
    CAST(sum(points) AS BIGINT) AS final_points,
    CAST(sum(goals_scored - goals_conceded) AS BIGINT) AS final_goal_difference,
    CAST(count(*) FILTER (WHERE points = 3) AS BIGINT) AS final_wins
  FROM team_matches GROUP BY div, season, team
),
spine AS (
  SELECT f.*, coalesce(f.season = '2025/26', FALSE) AS is_prediction_row,
         s.final_points, s.final_goal_difference, s.final_wins
  FROM features f LEFT JOIN final_standings s
    ON f.div = s.div AND f.season = s.season AND f.team = s.team
  WHERE f.matches_played BETWEEN 29 AND 31
),
design AS (
  SELECT div, season, team, is_prediction_row, final_points,
    CAST(goal_difference AS DOUBLE) / matches_played AS gd_per_game,
    CAST(home_points AS DOUBLE) / matches_played AS home_ppg,
    CAST(away_points AS DOUBLE) / matches_played AS away_ppg,
    points_per_game, avg_goals_scored, avg_goals_conceded, avg_shots_on_target,
    avg_shots_on_target_against, shot_accuracy, last_5_ppg, last_10_ppg, avg_implied_win_prob,
    CAST(matches_played AS DOUBLE) AS matches_played, CAST(current_points AS DOUBLE) AS current_points
  FROM spine
)"""


def with_ctes(ctes: str, body: str) -> str:
    """A complete reference query: the shared CTEs, then the job's own SELECT."""
    return f"WITH {ctes.strip()}\n{body.strip()}\n"
