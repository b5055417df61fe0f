"""Season reports over staged matches and team-match rows.

Each report is a grouped aggregation, so Spark combines partial sums on every
executor before the shuffle; a division holding a large share of all matches
costs one partial row per executor, not one task holding all its matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.config import DIV_SEASON_KEYS, TEAM_SEASON_KEYS
from leaguecast.functions.casts import season_start_year
from leaguecast.functions.names import normalise_person
from leaguecast.functions.outcomes import RESULT_CODES, safe_ratio
from leaguecast.operators.joins import join_with_nulls
from leaguecast.operators.ordered import ordered_blocks, with_rank
from leaguecast.operators.team_matches import (CROWDED_ROWS, ORDER_COLUMNS, latest_first_order, numbered_by_ranges, split_crowded,
                                               team_season_window, with_matchday)


def decided(staged: DataFrame) -> DataFrame:
    """Matches with a result code H, D or A."""
    return staged.where(F.col("result").isin(*RESULT_CODES))


def head_to_head(staged: DataFrame) -> DataFrame:
    """All-time record per division and unordered pair of teams; team_a is the smaller name."""
    home, away = F.col("home_team"), F.col("away_team")
    a_home = home < away
    result = F.col("result")
    a_won = (a_home & (result == "H")) | (~a_home & (result == "A"))
    b_won = (a_home & (result == "A")) | (~a_home & (result == "H"))
    pairs = staged.where(home.isNotNull() & away.isNotNull()).select(
        "div", F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b"),
        a_won.alias("a_won"), b_won.alias("b_won"), (result == "D").alias("drawn"),
        F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals")).alias("a_goals"),
        F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals")).alias("b_goals"))
    return pairs.groupBy("div", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"), F.count_if("a_won").alias("a_wins"),
        F.count_if("drawn").alias("draws"), F.count_if("b_won").alias("b_wins"),
        F.sum("a_goals").alias("a_goals"), F.sum("b_goals").alias("b_goals"))


def home_advantage(staged: DataFrame) -> DataFrame:
    """Home, draw and away shares, goals and home points per match, per (div, season)."""
    result = F.col("result")
    return decided(staged).groupBy(*DIV_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((result == "H").cast("double")).alias("home_win_share"),
        F.avg((result == "D").cast("double")).alias("draw_share"),
        F.avg((result == "A").cast("double")).alias("away_win_share"),
        F.avg("home_goals").alias("avg_home_goals"),
        F.avg("away_goals").alias("avg_away_goals"),
        F.avg(F.when(result == "H", 3).when(result == "D", 1).otherwise(0)).alias("home_points_per_match"))


def halftime_turnarounds(tm: DataFrame) -> DataFrame:
    """Points won from behind and dropped from ahead at half time, per team-season."""
    known = tm.where(F.col("ht_goals_scored").isNotNull() & F.col("ht_goals_conceded").isNotNull()
                     & F.col("result").isin(*RESULT_CODES))
    behind = F.col("ht_goals_scored") < F.col("ht_goals_conceded")
    ahead = F.col("ht_goals_scored") > F.col("ht_goals_conceded")
    return known.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count_if(behind).alias("behind_at_half"),
        F.sum(F.when(behind, F.col("points")).otherwise(0)).cast("long").alias("points_from_behind"),
        F.count_if(ahead).alias("ahead_at_half"),
        F.sum(F.when(ahead, 3 - F.col("points")).otherwise(0)).cast("long").alias("points_dropped_from_ahead"))


def season_over_season(standings: DataFrame, exclude_season: str) -> DataFrame:
    """Change in final points and goal difference from the team's previous season in the division."""
    done = standings.where(~F.col("season").eqNullSafe(exclude_season))
    order = Window.partitionBy("div", "team").orderBy(season_start_year(F.col("season")), "season")
    prev = done.select(*TEAM_SEASON_KEYS, "final_points", "final_goal_difference",
                       F.lag("season").over(order).alias("previous_season"),
                       F.lag("final_points").over(order).alias("prev_points"),
                       F.lag("final_goal_difference").over(order).alias("prev_gd"))
    return prev.where(F.col("previous_season").isNotNull()).select(
        *TEAM_SEASON_KEYS, "previous_season",
        (F.col("final_points") - F.col("prev_points")).alias("points_change"),
        (F.col("final_goal_difference") - F.col("prev_gd")).alias("goal_difference_change"))


def shot_conversion(tm: DataFrame) -> DataFrame:
    """Goals per shot and per shot on target, for and against, per team-season."""
    needed = ("goals_scored", "goals_conceded", "shots", "shots_against", "shots_on_target",
              "shots_on_target_against")
    known = tm.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in needed)))
    sums = known.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in needed])
    return sums.select(
        *TEAM_SEASON_KEYS, "matches",
        safe_ratio(F.col("goals_scored"), F.col("shots")).alias("conversion"),
        safe_ratio(F.col("goals_scored"), F.col("shots_on_target")).alias("on_target_conversion"),
        (1 - safe_ratio(F.col("goals_conceded"), F.col("shots_on_target_against"))).alias("save_rate"))


def scoreline_distribution(staged: DataFrame, cap: int = 5) -> DataFrame:
    """Share of each full-time score per division, goals above ``cap`` grouped at ``cap``."""
    known = staged.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    counts = known.groupBy("div", F.least("home_goals", F.lit(cap)).alias("home_goals"),
                           F.least("away_goals", F.lit(cap)).alias("away_goals")).agg(
        F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy("div"))
    return counts.withColumn("share", F.col("matches") / total)


def division_summary(divisions: DataFrame, staged: DataFrame) -> DataFrame:
    """One line per division: seasons and teams covered and matches loaded."""
    per_div = staged.groupBy("div").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"), F.count(F.lit(1)).alias("matches"))
    teams = (staged.select("div", F.explode(F.array("home_team", "away_team")).alias("team"))
             .groupBy("div").agg(F.count_distinct("team").alias("teams")))
    out = divisions.select("div", "name", "country", "tier").join(per_div, "div", "left").join(teams, "div", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("seasons", "teams", "matches")}
    return out.withColumns(zero).select("div", "name", "country", "tier", "first_season", "last_season",
                                        "seasons", "teams", "matches")


def defensive_record(tm: DataFrame) -> DataFrame:
    """Clean sheets, matches without scoring and matches where both sides scored."""
    gs, gc = F.col("goals_scored"), F.col("goals_conceded")
    return tm.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(gc == 0).alias("clean_sheets"),
        F.count_if(gs == 0).alias("failed_to_score"),
        F.count_if((gs > 0) & (gc > 0)).alias("both_scored"))


def discipline_table(tm: DataFrame) -> DataFrame:
    """Cards, fouls and corners for and against per team-season."""
    sums = tm.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("yellow_cards").alias("yellow_cards"), F.sum("red_cards").alias("red_cards"),
        F.sum("fouls").alias("fouls"), F.sum("corners").alias("corners"),
        F.sum("corners_against").alias("corners_against"), F.avg("fouls").alias("avg_fouls"))
    return sums.withColumn("discipline_points", F.col("yellow_cards") + 3 * F.col("red_cards"))


def kickoff_time_effects(staged: DataFrame) -> DataFrame:
    """Home results and goals by kick-off time per division."""
    kickoff = F.trim(F.col("time"))
    rows = decided(staged).where(kickoff.isNotNull() & (kickoff != "")).withColumn("kickoff", kickoff)
    total = F.when(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull(),
                   F.col("home_goals") + F.col("away_goals"))
    return rows.groupBy("div", "kickoff").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("result") == "H").cast("double")).alias("home_win_share"),
        F.avg(total).alias("avg_goals"))


def team_history_depth(standings: DataFrame) -> DataFrame:
    """Earlier seasons of each team in the same division, and their average final points."""
    known = standings.where(F.col("season").isNotNull()).withColumn(
        "start_year", season_start_year(F.col("season")))
    earlier = (Window.partitionBy("div", "team").orderBy("start_year")
               .rangeBetween(Window.unboundedPreceding, -1))
    prior = F.count(F.lit(1)).over(earlier)
    return known.select(*TEAM_SEASON_KEYS, prior.alias("prior_seasons"),
                        (prior == 0).alias("newcomer"),
                        F.avg("final_points").over(earlier).alias("prior_avg_points"))


def _sum_known(*cols: str) -> Column:
    """Sum of all non-NULL values of several columns; NULL when there is none."""
    sums = [F.sum(c) for c in cols]
    any_known = sums[0].isNotNull()
    for s in sums[1:]:
        any_known = any_known | s.isNotNull()
    total = sum((F.coalesce(s, F.lit(0)) for s in sums[1:]), F.coalesce(sums[0], F.lit(0)))
    return F.when(any_known, total)


def referee_card_rates(staged: DataFrame) -> DataFrame:
    """Matches and cards per referee and division; names match regardless of case and spacing."""
    named = staged.withColumn("referee", normalise_person(F.col("referee"))).where(F.col("referee").isNotNull())
    yellows = F.when(F.col("home_yellow_cards").isNotNull() & F.col("away_yellow_cards").isNotNull(),
                     F.col("home_yellow_cards") + F.col("away_yellow_cards"))
    return named.groupBy("referee", "div").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(yellows).alias("avg_yellow"),
        _sum_known("home_red_cards", "away_red_cards").alias("red_cards"))


def schedule_integrity(staged: DataFrame) -> DataFrame:
    """Self-play, double bookings, repeated fixtures and overfull seasons in the current loads."""
    both = staged.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    date_text = F.coalesce(F.date_format("match_date", "yyyy-MM-dd"), F.lit("null"))
    self_play = both.where(F.col("home_team") == F.col("away_team")).select(
        F.lit("self_play").alias("check"), "div", "season", F.col("home_team").alias("team"),
        date_text.alias("detail"))
    sides = both.select("div", "season", "match_date", "home_team", "away_team",
                        F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    double_booked = (sides.where(F.col("match_date").isNotNull())
                     .groupBy("div", "season", "team", "match_date")
                     .agg(F.count_distinct("home_team", "away_team").alias("fixtures"))
                     .where(F.col("fixtures") >= 2)
                     .select(F.lit("double_booked").alias("check"), "div", "season", "team",
                             F.date_format("match_date", "yyyy-MM-dd").alias("detail")))
    repeat = (both.groupBy("div", "season", "home_team", "away_team").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select(F.lit("repeat_fixture").alias("check"), "div", "season",
                      F.col("home_team").alias("team"), F.col("away_team").alias("detail")))
    rows = sides.groupBy("div", "season", "team").agg(F.count(F.lit(1)).alias("n"))
    teams = rows.groupBy("div", "season").agg(F.count(F.lit(1)).alias("k"))
    too_many = (join_with_nulls(rows, teams, ["div", "season"])
                .where(F.col("n") > 2 * (F.col("k") - 1))
                .select(F.lit("too_many").alias("check"), "div", "season", "team",
                        F.col("n").cast("string").alias("detail")))
    return self_play.unionByName(double_booked).unionByName(repeat).unionByName(too_many).distinct()


def referee_home_bias(staged: DataFrame) -> DataFrame:
    """Home win share and cards per referee against the division's own average.

    Both the referee and the division figures are grouped aggregations over the
    decided matches; the division figures join back on ``div``.
    """
    rows = decided(staged).withColumn("referee", normalise_person(F.col("referee")))
    home_win = (F.col("result") == "H").cast("double")
    per_div = rows.groupBy("div").agg(F.avg(home_win).alias("division_home_win_share"))
    per_ref = rows.where(F.col("referee").isNotNull()).groupBy("referee", "div").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(home_win).alias("home_win_share"),
        F.avg("home_yellow_cards").alias("avg_home_yellow"), F.avg("away_yellow_cards").alias("avg_away_yellow"))
    return join_with_nulls(per_ref, per_div, ["div"]).select(
        "referee", "div", "matches", "home_win_share", "division_home_win_share",
        (F.col("home_win_share") - F.col("division_home_win_share")).alias("home_win_share_gap"),
        "avg_home_yellow", "avg_away_yellow")


def rolling_venue_form(tm: DataFrame, cutoff: int, last: int = 5, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Points per match over each team's last ``last`` matches at the same venue, after every match.

    ``tm`` holds each line once. Rows are moved once, to their team-season. Only
    team-seasons of more than ``crowded_rows`` rows are split into ranges instead.
    """
    few, many = split_crowded(tm.select(*TEAM_SEASON_KEYS, *ORDER_COLUMNS, "points"), crowded_rows)
    recent = Window.partitionBy(*TEAM_SEASON_KEYS, "is_home").orderBy("matchday").rowsBetween(1 - last, Window.currentRow)
    counted = F.count(F.lit(1)).over(recent)
    rolled = with_matchday(few.repartition(*TEAM_SEASON_KEYS)).select(
        *TEAM_SEASON_KEYS, "matchday", "is_home", "points", counted.alias("venue_matches"),
        (F.sum("points").over(recent) / counted).alias("venue_ppg"))
    return rolled if many.isEmpty() else rolled.unionByName(_venue_form_by_ranges(many, cutoff, last))


def _venue_form_by_ranges(tm: DataFrame, cutoff: int, last: int) -> DataFrame:
    """``rolling_venue_form`` without any task holding a whole team-season.

    Matchdays come from team-season range blocks and
    running venue points from (team-season, venue) range blocks, so no task holds
    a whole group; the total ``last`` venue matches back comes from an equi-join.
    """
    numbered, _ = numbered_by_ranges(tm, cutoff, keep=("points",))
    numbered = numbered.select(*TEAM_SEASON_KEYS, "is_home", "matchday", "points")
    venue = ordered_blocks(numbered, (*TEAM_SEASON_KEYS, "is_home"), [F.col("matchday").asc()], sums=("points",))
    running = venue.rows.select(*TEAM_SEASON_KEYS, *venue.keys, "is_home", "matchday", "points",
                                venue.position().alias("venue_position"),
                                venue.running_sum("points").alias("venue_points"))
    earlier = running.select(*venue.keys, (F.col("venue_position") + last).alias("venue_position"),
                             F.col("venue_points").alias("venue_points_before"))
    joined = running.join(earlier, [*venue.keys, "venue_position"], "left")
    counted = F.least(F.col("venue_position"), F.lit(last))
    ppg = (F.col("venue_points") - F.coalesce(F.col("venue_points_before"), F.lit(0))) / counted
    return joined.select(*TEAM_SEASON_KEYS, F.col("matchday").cast("int").alias("matchday"), "is_home",
                         "points", counted.cast("long").alias("venue_matches"), ppg.alias("venue_ppg"))


def unbeaten_runs(tm: DataFrame, cutoff: int) -> DataFrame:
    """Longest unbeaten and winless runs per team-season, in matchday order.

    ``tm`` holds each line once; team-seasons are split by ranges of the order.
    A run ends at the latest earlier row that breaks it; its length is the
    distance back to that row, found from block prefixes, then the longest run
    per team-season is a grouped aggregate.
    """
    flagged = tm.withColumns({"_breaks_unbeaten": ~((F.col("win") == 1) | (F.col("draw") == 1)),
                              "_breaks_winless": F.col("win") != 0})
    rows, blocks = numbered_by_ranges(flagged, cutoff, flags=("_breaks_unbeaten", "_breaks_winless"), keep=())
    md = F.col("matchday")
    u = F.when(~F.col("_breaks_unbeaten"), md - F.coalesce(blocks.last_flagged("_breaks_unbeaten"), F.lit(0)))
    w = F.when(~F.col("_breaks_winless"), md - F.coalesce(blocks.last_flagged("_breaks_winless"), F.lit(0)))
    runs = rows.select(*TEAM_SEASON_KEYS, "matchday", F.coalesce(u, F.lit(0)).alias("u"),
                       F.coalesce(w, F.lit(0)).alias("w"))
    # Length and end in one number, the earliest end first: a maximum of numbers needs no sorted rows.
    best = runs.groupBy(*TEAM_SEASON_KEYS).agg(
        F.max(F.shiftleft(F.col("u").cast("long") + 1, 32) - F.col("matchday")).alias("best"), F.max("w").alias("longest_winless"))
    longest = F.shiftright("best", 32)
    end = F.shiftleft(longest + 1, 32) - F.col("best")
    longest, start = longest.cast("int"), F.when(longest > 0, end - longest + 1).cast("int")
    return best.select(*TEAM_SEASON_KEYS, longest.alias("longest_unbeaten"), start.alias("unbeaten_start"),
                       F.col("longest_winless").cast("int").alias("longest_winless"))


def current_form_table(tm: DataFrame, last: int = 6) -> DataFrame:
    """Points and results of each team's ``last`` latest matches, ranked within division.

    ``tm`` holds each line once. Matches are numbered latest first, so every
    executor keeps at most ``last`` per team before the shuffle.
    """
    age = F.row_number().over(team_season_window().orderBy(*latest_first_order()))
    recent = tm.withColumn("age", age).where(F.col("age") <= last)
    letter = (F.when(F.col("win") == 1, "W").when(F.col("draw") == 1, "D")
              .when(F.col("loss") == 1, "L").otherwise("?"))
    form = recent.groupBy(*TEAM_SEASON_KEYS).agg(
        F.sum("points").cast("long").alias("form_points"),
        F.array_sort(F.collect_list(F.struct((-F.col("age")).alias("age"), letter.alias("letter")))).alias("seq"))
    form = form.select("div", "team", "form_points",
                       F.array_join(F.transform("seq", lambda x: x["letter"]), "").alias("form_string"))
    return with_rank(form, ("div",), [F.desc("form_points"), F.asc_nulls_last("team")], "form_position")
