"""Each staged match seen from both sides, numbered by matchday within a season.

One scan of the staged table yields two rows per match through ``inline`` over
a two-element array, instead of a union of two scans. The numbering window and
every later team-season aggregate share one hash partitioning on
(div, season, team), so the whole feature pipeline needs one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, TEAM_SEASON_KEYS, ForecastConfig
from leaguecast.functions.outcomes import match_points, outcome_flags
from leaguecast.operators.ordered import Blocks, ordered_blocks

# Per-side measures: name -> (staged column for the home side, for the away side).
SIDE_MEASURES = {
    "shots": ("home_shots", "away_shots"),
    "shots_against": ("away_shots", "home_shots"),
    "shots_on_target": ("home_shots_on_target", "away_shots_on_target"),
    "shots_on_target_against": ("away_shots_on_target", "home_shots_on_target"),
    "corners": ("home_corners", "away_corners"),
    "corners_against": ("away_corners", "home_corners"),
    "fouls": ("home_fouls", "away_fouls"),
    "fouls_against": ("away_fouls", "home_fouls"),
    "yellow_cards": ("home_yellow_cards", "away_yellow_cards"),
    "red_cards": ("home_red_cards", "away_red_cards"),
    "ht_goals_scored": ("ht_home_goals", "ht_away_goals"),
    "ht_goals_conceded": ("ht_away_goals", "ht_home_goals"),
    "win_odds": ("pinnacle_home_odds", "pinnacle_away_odds"),
    "avg_close_win_odds": ("avg_close_home_odds", "avg_close_away_odds"),
    "avg_close_lose_odds": ("avg_close_away_odds", "avg_close_home_odds"),
    "avg_close_draw_odds": ("avg_close_draw_odds", "avg_close_draw_odds"),
}

# Measures the team-season features read.
FEATURE_MEASURES = ("shots", "shots_against", "shots_on_target", "shots_on_target_against",
                    "avg_close_win_odds")
TEAM_MATCH_MEASURES = ("shots", "shots_against", "shots_on_target", "shots_on_target_against",
                       "corners", "yellow_cards", "red_cards", "win_odds", "avg_close_win_odds")


def staged_columns_for(measures: tuple[str, ...], carry: tuple[str, ...] = ()) -> list[str]:
    """Staged columns that team_matches reads for the given measures."""
    base = ["file_id", "line_no", "div", "season", "match_date", "home_team", "away_team",
            "home_goals", "away_goals", "result"]
    extra = [col for m in measures for col in SIDE_MEASURES[m]]
    return list(dict.fromkeys(base + extra + list(carry)))


def _side(is_home: bool, measures: tuple[str, ...], cfg: ForecastConfig) -> Column:
    own, other = ("home", "away") if is_home else ("away", "home")
    fields = [
        F.lit(1 if is_home else 0).alias("is_home"),
        F.col(f"{own}_team").alias("team"),
        F.col(f"{other}_team").alias("opponent"),
        F.col(f"{own}_goals").alias("goals_scored"),
        F.col(f"{other}_goals").alias("goals_conceded"),
        match_points(F.col("result"), is_home, cfg.win_points, cfg.draw_points).alias("points"),
    ]
    fields += [flag.alias(name) for name, flag in outcome_flags(F.col("result"), is_home).items()]
    fields += [F.col(SIDE_MEASURES[m][0 if is_home else 1]).alias(m) for m in measures]
    return F.struct(*fields)


def team_matches(staged: DataFrame, measures: tuple[str, ...] = TEAM_MATCH_MEASURES,
                 cfg: ForecastConfig = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per staged match: the home side (is_home 1) and the away side (0).

    ``measures`` names the per-side statistics to carry (see SIDE_MEASURES);
    ``carry`` names staged columns copied unchanged to both rows.
    """
    sides = F.array(_side(True, measures, cfg), _side(False, measures, cfg))
    return staged.select("file_id", "line_no", "div", "season", "match_date", *carry,
                         F.inline(sides))


def by_team_season(tm: DataFrame) -> DataFrame:
    """Hash-partition team-match rows on (div, season, team) and drop copies of a line.

    The numbering window and the team-season aggregates need exactly this
    partitioning, so removing copies here costs no shuffle of its own: a line
    appended twice gives identical team rows, which meet in one partition.
    """
    return tm.repartition(*TEAM_SEASON_KEYS).distinct()


def team_season_window() -> Window:
    return Window.partitionBy(*TEAM_SEASON_KEYS)


def matchday_order() -> list[Column]:
    """Date order with NULL dates first, home before away, then opponent and line."""
    return [F.col("match_date").asc_nulls_first(), F.col("is_home").desc(),
            F.col("opponent").asc_nulls_first(), F.col("file_id").asc(), F.col("line_no").asc()]


def latest_first_order() -> list[Column]:
    """The matchday order backwards."""
    return [F.col("match_date").desc_nulls_last(), F.col("is_home").asc(),
            F.col("opponent").desc_nulls_last(), F.col("file_id").desc(), F.col("line_no").desc()]


def with_matchday(tm: DataFrame) -> DataFrame:
    """Number each team's matches 1, 2, ... within (div, season, team) in date order."""
    return tm.withColumn("matchday", F.row_number().over(team_season_window().orderBy(*matchday_order())))


#: A team-season of more rows than this is cut down on every executor before it is moved.
CROWDED_ROWS = 10_000


def split_crowded(tm: DataFrame, crowded_rows: int = CROWDED_ROWS) -> tuple[DataFrame, DataFrame]:
    """(rows of ordinary team-seasons, rows of those with more than ``crowded_rows`` rows)."""
    tagged = tm.withColumn("_group", F.xxhash64(*TEAM_SEASON_KEYS))
    crowded = F.broadcast(tagged.groupBy("_group").count().where(F.col("count") > crowded_rows).select("_group"))
    return tuple(tagged.join(crowded, "_group", how).drop("_group") for how in ("left_anti", "left_semi"))


def first_matches(tm: DataFrame, limit: int, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """The first ``limit`` matches of every team-season, numbered by ``matchday``.

    ``tm`` must hold each line once. Rows are moved to their team-season as they are
    and sorted there, in small partitions; sorting them where they are read would
    spill most of them. Only team-seasons of more than ``crowded_rows`` rows are
    sorted and cut first, so that no task gets all rows of one of those.
    """
    few, crowded = split_crowded(tm, crowded_rows)
    many = with_matchday(crowded).where(F.col("matchday") <= limit)
    rows = few.unionByName(many.drop("matchday")).repartition(*TEAM_SEASON_KEYS)
    return with_matchday(rows).where(F.col("matchday") <= limit)


def with_recency(numbered: DataFrame, cutoff: int) -> DataFrame:
    """Number the matches up to the cutoff newest first; NULL after the cutoff.

    The reverse numbering is the count of counted matches minus the matchday,
    so it needs no second sort.
    """
    played = F.count(F.lit(1)).over(team_season_window())
    counted = F.least(played, F.lit(cutoff))
    return numbered.withColumn(
        "recency", F.when(F.col("matchday") <= cutoff, counted - F.col("matchday") + 1).cast("int"))


def numbered_team_matches(tm: DataFrame, cutoff: int, keep_all: bool = True, deduped: bool = False) -> DataFrame:
    """Matchday and recency for every team-match row.

    Unless ``deduped``, rows are partitioned by team-season first (see
    ``by_team_season``), so staged input may still hold copies of a line.

    With ``keep_all=False`` only rows up to the cutoff are kept (see ``first_matches``
    for how deduplicated input gets there).
    """
    if deduped and not keep_all:
        return with_recency(first_matches(tm, cutoff), cutoff)
    numbered = with_matchday(tm if deduped else by_team_season(tm))
    if not keep_all:
        numbered = numbered.where(F.col("matchday") <= cutoff)
    return with_recency(numbered, cutoff)


ORDER_COLUMNS = ("match_date", "is_home", "opponent", "file_id", "line_no")


def numbered_by_ranges(tm: DataFrame, cutoff: int, sums: tuple[str, ...] = (),
                       flags: tuple[str, ...] = (), keep: tuple[str, ...] | None = None
                       ) -> tuple[DataFrame, Blocks]:
    """Matchday and recency of every row, without any task holding a whole team-season.

    ``tm`` must hold each line once. Rows are split into ranges of (team-season,
    matchday order); see ``ordered.ordered_blocks``. Returns the numbered rows and
    the blocks, for running sums of ``sums`` and latest positions of ``flags``.
    ``keep`` names the other columns to carry; the blocks are written to the
    checkpoint folder, so carrying only what is needed keeps that write small.
    """
    if keep is not None:
        tm = tm.select(*dict.fromkeys([*TEAM_SEASON_KEYS, *ORDER_COLUMNS, *keep, *sums, *flags]))
    blocks = ordered_blocks(tm, TEAM_SEASON_KEYS, matchday_order(), sums=sums, flags=flags)
    matchday = blocks.position().cast("int")
    counted = F.least(blocks.group_rows(), F.lit(cutoff))
    rows = (blocks.rows.withColumn("matchday", matchday)
            .withColumn("recency", F.when(F.col("matchday") <= cutoff,
                                          counted - F.col("matchday") + 1).cast("int"))
            .withColumn("team_rows", blocks.group_rows()))
    return rows, blocks
