"""From raw loads to the typed staged match table every later job reads.

A season file may be loaded several times as the season grows; only its latest
load counts. Lines a load appended twice are identical copies and are kept once.
The season comes from the loader's column, or else from the file name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.functions.casts import (as_count, as_count_lenient, as_odds, as_odds_strict,
                                        parse_match_date, season_code, season_from_code)

# Strict integer counts: raw column and staged name.
COUNT_COLUMNS = (
    ("fthg", "home_goals"), ("ftag", "away_goals"),
    ("hthg", "ht_home_goals"), ("htag", "ht_away_goals"),
    ("hs", "home_shots"),
    ("hst", "home_shots_on_target"), ("ast", "away_shots_on_target"),
    ("hc", "home_corners"), ("ac", "away_corners"),
    ("hf", "home_fouls"), ("af", "away_fouls"),
    ("hy", "home_yellow_cards"), ("ay", "away_yellow_cards"),
    ("hr", "home_red_cards"), ("ar", "away_red_cards"),
)

# Odds: raw column and staged name (one bookmaker and the market average,
# pre-match and closing, for home, draw and away).
ODDS_COLUMNS = (
    ("psh", "pinnacle_home_odds"), ("psd", "pinnacle_draw_odds"), ("psa", "pinnacle_away_odds"),
    ("avgh", "avg_home_odds"), ("avgd", "avg_draw_odds"), ("avga", "avg_away_odds"),
    ("psch", "pinnacle_close_home_odds"), ("pscd", "pinnacle_close_draw_odds"),
    ("psca", "pinnacle_close_away_odds"),
    ("avgch", "avg_close_home_odds"), ("avgcd", "avg_close_draw_odds"),
    ("avgca", "avg_close_away_odds"),
)

STAGED_COLUMNS = (
    ["file_id", "line_no", "div", "season", "match_date", "time", "home_team", "away_team",
     "home_goals", "away_goals", "result", "ht_home_goals", "ht_away_goals", "ht_result",
     "referee", "home_shots", "away_shots"]
    + [name for _, name in COUNT_COLUMNS if name not in (
        "home_goals", "away_goals", "ht_home_goals", "ht_away_goals", "home_shots")]
    + [name for _, name in ODDS_COLUMNS]
)


# Raw columns each staged column is typed from.
RAW_SOURCE = {
    **{name: raw for raw, name in COUNT_COLUMNS},
    **{name: raw for raw, name in ODDS_COLUMNS},
    "file_id": "file_id", "line_no": "line_no", "div": "div", "season": "season",
    "match_date": "date", "time": "time", "home_team": "home_team", "away_team": "away_team",
    "result": "ftr", "ht_result": "htr", "referee": "referee", "away_shots": "as_",
}


def latest_loads(season_files: DataFrame) -> DataFrame:
    """The current load of every file name, with the season its file name gives.

    The current load has the latest ``loaded_at``; ties go to the larger file_id.
    A grouped max over a (loaded_at, file_id) struct aggregates partially on each
    executor, so a file name loaded very many times never lands in one task.
    """
    code = season_code(F.col("file_name"))
    return (season_files
            .groupBy("file_name")
            .agg(F.max(F.struct("loaded_at", "file_id")).alias("latest"))
            .select(F.col("latest.file_id").alias("file_id"), "file_name",
                    F.col("latest.loaded_at").alias("loaded_at"),
                    season_from_code(code).alias("file_season")))


def current_rows(match_rows: DataFrame, season_files: DataFrame, raw_columns=None) -> DataFrame:
    """Rows of the current loads, with ``file_season``, the season of their file name.

    Rows of earlier loads of a file are gone even where the later load lacks them.
    Lines a load appended twice are still present; ``current_lines`` keeps one.
    """
    rows = match_rows if raw_columns is None else match_rows.select(*raw_columns)
    loads = latest_loads(season_files).select("file_id", "file_season")
    # One small row per file, for hundreds of lines each: the lines stay where they are.
    return rows.join(F.broadcast(loads), "file_id")


def loads_with_copies(rows: DataFrame) -> DataFrame:
    """``file_id`` of every load that holds a line number more than once.

    Each run of 64 line numbers is one row with a bit per number, so little is moved.
    """
    runs = rows.groupBy("file_id", F.shiftright("line_no", 6).alias("run")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(line_no & 63 as int))")).alias("seen"), F.count(F.lit(1)).alias("lines"))
    return runs.where(F.coalesce(F.bit_count("seen"), F.lit(0)) < F.col("lines")).select("file_id").distinct()


def without_copies(rows: DataFrame, build: Callable[[DataFrame], DataFrame], once: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(rows)`` with copies of a line removed by ``once``, which only loads with copies go through.

    All other rows need no shuffle.
    """
    copied = F.broadcast(loads_with_copies(rows))
    return build(rows.join(copied, "file_id", "left_anti")).union(once(build(rows.join(copied, "file_id", "left_semi"))))


def current_lines(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """Every raw column of the current loads, each (file_id, line_no) once."""
    rows = current_rows(match_rows, season_files).drop("file_season")
    return without_copies(rows, lambda part: part, lambda part: part.dropDuplicates(["file_id", "line_no"]))


def is_blank() -> Column:
    """A blank file line: division and both team names missing."""
    return F.col("div").isNull() & F.col("home_team").isNull() & F.col("away_team").isNull()


def typed_columns() -> dict[str, Column]:
    """Every staged column as an expression over a current-load row."""
    counts = {name: as_count(F.col(raw), raw) for raw, name in COUNT_COLUMNS}
    odds = {name: as_odds(F.col(raw)) for raw, name in ODDS_COLUMNS}
    return {
        "file_id": F.col("file_id"),
        "line_no": F.col("line_no"),
        "div": F.col("div"),
        "season": F.coalesce(F.col("season"), F.col("file_season")),
        "match_date": parse_match_date(F.col("date")),
        "time": F.col("time"),
        "home_team": F.col("home_team"),
        "away_team": F.col("away_team"),
        "result": F.col("ftr"),
        "ht_result": F.col("htr"),
        "referee": F.col("referee"),
        "away_shots": as_count_lenient(F.col("as_")),
        **counts,
        **odds,
    }


def stage_rows(rows: DataFrame, columns: Sequence[str] | None = None, dedupe: bool = True,
               checked: Sequence[str] = ()) -> DataFrame:
    """Type current-load rows that carry ``file_season``; blank lines dropped, copies removed.

    ``columns`` limits the staged columns built (file_id and line_no are always
    kept). Each (file_id, line_no) appears once: lines appended twice are
    identical, so a ``distinct`` over the typed columns of the loads that hold
    copies removes them (see ``without_copies``). Repeated matches on
    different lines are kept. With ``dedupe=False`` copies stay, for callers
    that remove them later inside a shuffle they need anyway. ``checked`` columns
    are typed as well, so bad text in them fails the job, but go no further.
    """
    wanted = list(STAGED_COLUMNS) if columns is None else (
        ["file_id", "line_no"] + [c for c in columns if c not in ("file_id", "line_no")])
    typed = typed_columns()
    kept = rows.where(~is_blank())
    if checked:
        # Always true; it makes every checked column be read and typed.
        kept = kept.where(F.xxhash64(*[typed[c] for c in checked]) >= -(1 << 63))

    def build(part: DataFrame) -> DataFrame:
        return part.select(*[typed[c].alias(c) for c in wanted])

    return without_copies(kept, build, DataFrame.distinct) if dedupe else build(kept)


def raw_columns_for(columns: Sequence[str] | None) -> list[str]:
    wanted = list(STAGED_COLUMNS) if columns is None else ["file_id", "line_no", *columns]
    return sorted({RAW_SOURCE[c] for c in wanted} | {"div", "home_team", "away_team"})


def staged_matches(match_rows: DataFrame, season_files: DataFrame,
                   columns: Sequence[str] | None = None, dedupe: bool = True, checked: Sequence[str] = ()) -> DataFrame:
    """The staging layer: current loads, blank lines dropped, typed and renamed."""
    read = raw_columns_for(None if columns is None else [*columns, *checked])
    return stage_rows(current_rows(match_rows, season_files, read), columns, dedupe, checked)


def staged_odds(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """All twelve odds columns of every staged match; text that is no number fails the job.

    The last filter is always true. It makes every odds column be read, also where
    a caller goes on with some of them only.
    """
    rows = current_rows(match_rows, season_files, raw_columns_for([name for _, name in ODDS_COLUMNS]))
    odds = without_copies(rows.where(~is_blank()), lambda part: part.select(
        "file_id", "line_no", *[as_odds_strict(F.col(raw), raw).alias(name) for raw, name in ODDS_COLUMNS]), DataFrame.distinct)
    return odds.where(F.xxhash64(*[name for _, name in ODDS_COLUMNS]) >= -(1 << 63))


def with_file_season(rows: DataFrame) -> DataFrame:
    """Add ``file_season`` from a ``file_name`` column the rows carry."""
    return rows.withColumn("file_season", season_from_code(season_code(F.col("file_name"))))
