"""Team-season features at the match cutoff, season labels and the training spine.

Features and labels group the same team-match rows by the same keys, so their
aggregates share a hash partitioning and join without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, TEAM_SEASON_KEYS, ForecastConfig
from leaguecast.functions.outcomes import round3, safe_ratio
from leaguecast.operators.joins import join_with_nulls
from leaguecast.operators.team_matches import (FEATURE_MEASURES, first_matches, numbered_team_matches, team_matches,
                                               team_season_window)

FEATURE_COLUMNS = (
    "matches_played", "current_points", "goals_scored", "goals_conceded", "goal_difference",
    "wins", "draws", "losses", "avg_goals_scored", "avg_goals_conceded", "points_per_game",
    "avg_shots_on_target", "avg_shots_on_target_against", "shot_accuracy",
    "home_points", "away_points", "last_5_ppg", "last_10_ppg", "avg_implied_win_prob",
)
LABEL_COLUMNS = ("final_points", "final_goal_difference", "final_wins")


def form_column(n: int) -> str:
    return f"last_{n}_ppg"


def feature_aggregates(cfg: ForecastConfig = DEFAULT, running: bool = False) -> list[Column]:
    """The feature aggregates of one team-season over the rows given (those up to the cutoff).

    With ``running`` they are window expressions instead: what the aggregates would be
    if each row, numbered by ``matchday``, were the last one given. Goal difference is a difference of sums and shot accuracy a ratio of sums,
    so a NULL score drops out of each sum separately.
    """
    def over_rows(aggregate: Column, latest: int | None = None) -> Column:
        start = Window.unboundedPreceding if latest is None else 1 - latest
        frame = team_season_window().orderBy("matchday").rowsBetween(start, Window.currentRow)
        return aggregate.over(frame) if running else aggregate

    def total(name: str) -> Column:
        return over_rows(F.sum(name))

    def mean(name: str) -> Column:
        return round3(over_rows(F.avg(name)))

    def venue(is_home: int) -> Column:
        return over_rows(F.sum(F.when(F.col("is_home") == is_home, F.col("points")).otherwise(0)))

    def form(n: int) -> Column:
        return over_rows(F.avg("points"), latest=n) if running else F.avg(F.when(F.col("recency") <= n, F.col("points")))

    aggs = [
        over_rows(F.count(F.lit(1))).alias("matches_played"),
        total("points").alias("current_points"),
        total("goals_scored").alias("goals_scored"),
        total("goals_conceded").alias("goals_conceded"),
        (total("goals_scored") - total("goals_conceded")).alias("goal_difference"),
        total("win").alias("wins"),
        total("draw").alias("draws"),
        total("loss").alias("losses"),
        mean("goals_scored").alias("avg_goals_scored"),
        mean("goals_conceded").alias("avg_goals_conceded"),
        mean("points").alias("points_per_game"),
        mean("shots_on_target").alias("avg_shots_on_target"),
        mean("shots_on_target_against").alias("avg_shots_on_target_against"),
        round3(safe_ratio(total("shots_on_target"), total("shots"))).alias("shot_accuracy"),
        venue(1).alias("home_points"),
        venue(0).alias("away_points"),
    ]
    for n in cfg.form_windows:
        aggs.append(round3(form(n)).alias(form_column(n)))
    odds = F.col("avg_close_win_odds")
    aggs.append(round3(over_rows(F.avg(F.when(odds != 0, 1.0 / odds)))).alias("avg_implied_win_prob"))
    return aggs


def label_aggregates(cfg: ForecastConfig = DEFAULT) -> list[Column]:
    """Season labels over every row: points, per-match goal difference summed, wins."""
    return [
        F.sum("points").alias("final_points"),
        F.sum(F.col("goals_scored") - F.col("goals_conceded")).alias("final_goal_difference"),
        F.count_if(F.col("points") == cfg.win_points).alias("final_wins"),
    ]


def feature_columns(cfg: ForecastConfig = DEFAULT) -> list[str]:
    base = list(FEATURE_COLUMNS)
    forms = [form_column(n) for n in cfg.form_windows]
    return base[:16] + forms + ["avg_implied_win_prob"]


def team_season_features(staged: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per (div, season, team): standings and rates over the first ``cutoff`` matches."""
    return team_season_features_from(team_matches(staged, FEATURE_MEASURES, cfg), cfg)


def team_season_features_from(tm: DataFrame, cfg: ForecastConfig = DEFAULT, deduped: bool = True) -> DataFrame:
    """Features from team-match rows that carry the feature measures.

    ``deduped`` says the rows hold each line once (staged with copies removed).
    """
    numbered = numbered_team_matches(tm, cfg.cutoff, keep_all=False, deduped=deduped)
    return numbered.groupBy(*TEAM_SEASON_KEYS).agg(*feature_aggregates(cfg))


def final_standings(staged: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per (div, season, team) over all matches, with no cutoff: the season labels."""
    tm = team_matches(staged, (), cfg)
    return tm.groupBy(*TEAM_SEASON_KEYS).agg(*label_aggregates(cfg))


def prediction_flag(cfg: ForecastConfig = DEFAULT) -> Column:
    """True for the season being forecast; false otherwise, a NULL season included."""
    return F.col("season").eqNullSafe(cfg.prediction_season)


def features_with_labels(staged: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Features at the cutoff and full-season labels of every team-season.

    ``staged`` must hold each line once. Features read the first ``cutoff`` matches
    of a team-season (see ``first_matches``); labels are partial sums.
    NULL keys match nothing and get NULL labels; the join itself treats them as
    values, so that both sides read the same staged rows.
    """
    joined = join_with_nulls(team_season_features(staged, cfg), final_standings(staged, cfg), TEAM_SEASON_KEYS, "left")
    known = F.concat(*TEAM_SEASON_KEYS).isNotNull()
    return joined.select(*TEAM_SEASON_KEYS, *feature_columns(cfg), *[F.when(known, F.col(c)).alias(c) for c in LABEL_COLUMNS])


def spine_columns(cfg: ForecastConfig = DEFAULT) -> list[str]:
    feats = feature_columns(cfg)
    ordered = ["matches_played", "current_points", "goal_difference", "goals_scored", "goals_conceded"]
    return ordered + [c for c in feats if c not in ordered]


def keep_eligible(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Team-seasons with ``min_matches`` to ``cutoff`` matches counted, inclusive."""
    return df.where(F.col("matches_played").between(cfg.min_matches, cfg.cutoff))


def training_spine(staged: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Eligible team-seasons with features, the prediction flag and season labels."""
    both = keep_eligible(features_with_labels(staged, cfg), cfg)
    return both.select(*TEAM_SEASON_KEYS, prediction_flag(cfg).alias("is_prediction_row"),
                       *spine_columns(cfg), *LABEL_COLUMNS)


def join_spine(features: DataFrame, standings: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The spine from separately built feature and label tables: a left join on keys.

    Both inputs are hash-partitioned on the keys by their own aggregations, so the
    join adds no exchange; NULL keys match nothing and get NULL labels.
    """
    eligible = keep_eligible(features, cfg)
    joined = eligible.join(standings, list(TEAM_SEASON_KEYS), "left")
    return joined.select(*TEAM_SEASON_KEYS, prediction_flag(cfg).alias("is_prediction_row"),
                         *spine_columns(cfg), *LABEL_COLUMNS)


# Model inputs: the linear model reads the first 13, the trees all 14.
LINEAR_INPUTS = ("points_per_game", "avg_goals_scored", "avg_goals_conceded", "gd_per_game",
                 "home_ppg", "away_ppg", "avg_shots_on_target", "avg_shots_on_target_against",
                 "shot_accuracy", "last_5_ppg", "last_10_ppg", "avg_implied_win_prob",
                 "matches_played")
TREE_INPUTS = LINEAR_INPUTS + ("current_points",)


def with_per_game_rates(spine: DataFrame) -> DataFrame:
    """Goal difference, home and away points per match over all venues, unrounded."""
    per_game = {
        "gd_per_game": F.col("goal_difference") / F.col("matches_played"),
        "home_ppg": F.col("home_points") / F.col("matches_played"),
        "away_ppg": F.col("away_points") / F.col("matches_played"),
    }
    return spine.withColumns(per_game)


def design_matrix(spine: DataFrame) -> DataFrame:
    """Keys, flag, label and the 14 model inputs as doubles; NULLs stay NULL."""
    rated = with_per_game_rates(spine)
    return rated.select(*TEAM_SEASON_KEYS, "is_prediction_row", "final_points",
                        *[F.col(c).cast("double").alias(c) for c in TREE_INPUTS])


def training_rows(design: DataFrame) -> DataFrame:
    """Past team-seasons with a label: the rows models learn from."""
    return design.where(~F.col("is_prediction_row") & F.col("final_points").isNotNull())


def prediction_rows(design: DataFrame) -> DataFrame:
    return design.where(F.col("is_prediction_row"))


def features_at_every_cutoff(tm: DataFrame, max_cutoff: int = 38, form_window: int = 5) -> DataFrame:
    """Features of every team-season at each cutoff 1..max_cutoff, as running aggregates.

    ``tm`` holds each line once. The running windows see a team-season's first
    ``max_cutoff`` matches and no more. Each row stands for the cutoff equal to
    its matchday; a team's last row also stands for every later cutoff.
    """
    first = first_matches(tm, max_cutoff)
    so_far = team_season_window().orderBy("matchday").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = team_season_window().orderBy("matchday").rowsBetween(1 - form_window, Window.currentRow)
    odds = F.col("avg_close_win_odds")
    m = F.col("matchday")
    features = first.select(
        *TEAM_SEASON_KEYS, m, F.count(F.lit(1)).over(team_season_window()).alias("counted"),
        m.cast("long").alias("matches_played"),
        F.sum("points").over(so_far).cast("long").alias("current_points"),
        (F.sum("goals_scored").over(so_far) - F.sum("goals_conceded").over(so_far)).cast("long").alias("goal_difference"),
        round3(F.avg("points").over(so_far)).alias("points_per_game"),
        round3(F.avg("points").over(latest)).alias(form_column(form_window)),
        round3(F.avg(F.when(odds != 0, 1.0 / odds)).over(so_far)).alias("avg_implied_win_prob"))
    cutoffs = F.when(m == F.col("counted"), F.sequence(m, F.lit(max_cutoff))).otherwise(F.array(m))
    return features.select(*TEAM_SEASON_KEYS, F.explode(cutoffs).alias("cutoff"), "matches_played",
                           "current_points", "goal_difference", "points_per_game", form_column(form_window),
                           "avg_implied_win_prob")


def inputs_after_every_match(staged: DataFrame, cfg: ForecastConfig = DEFAULT, max_cutoff: int = 38) -> DataFrame:
    """Model inputs of every team-season after each of its first ``max_cutoff`` matches, with ``final_points``.

    The row with ``matches_played`` m holds what the inputs are at a cutoff of m. As
    everywhere, team-seasons with a NULL key have no label.
    """
    first = first_matches(team_matches(staged, FEATURE_MEASURES, cfg), max_cutoff)
    running = first.select(*TEAM_SEASON_KEYS, *feature_aggregates(cfg, running=True))
    labels = final_standings(staged, cfg).select(*TEAM_SEASON_KEYS, "final_points")
    return with_per_game_rates(running).join(labels, list(TEAM_SEASON_KEYS), "left").select(
        *TEAM_SEASON_KEYS, "final_points", *[F.col(c).cast("double").alias(c) for c in TREE_INPUTS])
