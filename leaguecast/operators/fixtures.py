"""What was known before a match, and which matches a team still has to play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, TEAM_SEASON_KEYS, ForecastConfig
from leaguecast.functions.casts import season_code, season_from_code
from leaguecast.operators.team_matches import matchday_order, team_matches


def two_known_teams() -> F.Column:
    """Both teams are named and differ."""
    return F.coalesce(F.col("home_team") != F.col("away_team"), F.lit(False))


def pre_match_features(staged: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every dated match with both teams' season record over strictly earlier days.

    The matches of a division's season are brought together once. Both teams' records
    and the two sides of a match are then found there, without moving rows again.
    """
    dated = staged.where(F.col("div").isNotNull() & F.col("season").isNotNull() & F.col("match_date").isNotNull())
    together = dated.select(
        "file_id", "line_no", "div", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals",
        "result").repartition("div", "season")
    margin = F.col("goals_scored") - F.col("goals_conceded")
    earlier = Window.partitionBy(*TEAM_SEASON_KEYS).orderBy(F.unix_date("match_date")).rangeBetween(Window.unboundedPreceding, -1)
    played = F.count(F.lit(1)).over(earlier)
    match = ("file_id", "line_no", "div", "season", "match_date", "home_team", "away_team", "result")
    sides = team_matches(together, (), cfg, carry=("home_team", "away_team", "result")).select(
        *match, "is_home", played.alias("played"), F.try_divide(F.sum("points").over(earlier), played).alias("ppg"),
        F.try_divide(F.sum(margin).over(earlier), F.count(margin).over(earlier)).alias("gd_per_game"))
    return sides.where(two_known_teams()).groupBy(*match).agg(*[
        F.max(F.when(F.col("is_home") == is_home, F.col(c))).alias(f"{side}_{c}")
        for side, is_home in (("home", 1), ("away", 0)) for c in ("played", "ppg", "gd_per_game")])


def remaining_fixture_strength(staged: DataFrame, season_files: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per file and team: meetings left after its first ``cutoff`` matches and how good those opponents were.

    Every team of a file meets every other at home and away. The meetings left are
    all of them less those already played, so their number and the opponents' points
    come from totals per file, and no list of all pairs is made. The matches of a file
    are brought together once; everything else is found there.
    """
    # One small row per file, for hundreds of matches each: the matches are not moved for it.
    named = staged.where(two_known_teams()).join(F.broadcast(season_files.select("file_id", "file_name")), "file_id")
    together = named.select("file_name", "file_id", "line_no", "div", "season", "match_date", "home_team", "away_team",
                            "home_goals", "away_goals", "result").repartition("file_name")
    per_team = Window.partitionBy("file_name", "team")
    counts = F.col("matchday") <= cfg.cutoff
    # Decimals, so that taking played meetings from the total leaves no rounding remainder.
    ppg = F.avg(F.when(counts, F.col("points"))).over(per_team).cast("decimal(20,17)")
    sides = (team_matches(together, (), cfg, carry=("file_name",))
             .withColumn("matchday", F.row_number().over(per_team.orderBy(*matchday_order())))
             .select("file_name", "file_id", "line_no", "team", "opponent", "is_home", counts.alias("counts"), ppg.alias("ppg")))
    match = Window.partitionBy("file_name", "file_id", "line_no")
    other = F.sum("ppg").over(match) - F.col("ppg")
    met = sides.withColumn("opponent_ppg", other.cast("decimal(20,17)")).where("counts").groupBy(
        "file_name", "team", "opponent", "is_home").agg(F.max("ppg").alias("ppg"), F.max("opponent_ppg").alias("opponent_ppg"))
    teams = met.groupBy("file_name", "team").agg(
        F.max("ppg").alias("ppg"), F.count(F.lit(1)).alias("met"), F.sum("is_home").alias("met_at_home"),
        F.sum("opponent_ppg").alias("met_ppg"))
    per_file = Window.partitionBy("file_name")
    others, all_ppg = F.count(F.lit(1)).over(per_file) - 1, F.sum("ppg").over(per_file)
    left = 2 * F.col("others") - F.col("met")
    return teams.withColumns({"others": others, "all_ppg": all_ppg}).select(
        "file_name", season_from_code(season_code(F.col("file_name"))).alias("season"), "team",
        left.alias("matches_left"), (F.col("others") - F.col("met_at_home")).alias("home_left"),
        F.try_divide((2 * (F.col("all_ppg") - F.col("ppg")) - F.col("met_ppg")).cast("double"), left).alias("opponents_ppg"))
