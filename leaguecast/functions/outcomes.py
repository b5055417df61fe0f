"""Points, outcome flags, safe ratios and rounding as the standings define them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes of a finished match: home win, draw, away win.
HOME_WIN, DRAW, AWAY_WIN = "H", "D", "A"
RESULT_CODES = (HOME_WIN, DRAW, AWAY_WIN)


def own_win_code(is_home: bool) -> str:
    return HOME_WIN if is_home else AWAY_WIN


def match_points(result: Column, is_home: bool, win: int = 3, draw: int = 1) -> Column:
    """Points for one side, read from the result code only; unknown or NULL gives 0."""
    return (F.when(result == own_win_code(is_home), F.lit(win))
            .when(result == DRAW, F.lit(draw))
            .otherwise(F.lit(0)))


def outcome_flags(result: Column, is_home: bool) -> dict[str, Column]:
    """0/1 win, draw and loss flags for one side; all 0 for an unknown result."""
    lose = AWAY_WIN if is_home else HOME_WIN
    return {
        "win": F.when(result == own_win_code(is_home), 1).otherwise(0),
        "draw": F.when(result == DRAW, 1).otherwise(0),
        "loss": F.when(result == lose, 1).otherwise(0),
    }


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or NULL."""
    return F.try_divide(a.cast("double"), b)


def round3(c: Column) -> Column:
    """Round half up to 3 places, the precision of every stored feature."""
    return F.round(c, 3)


def positive(c: Column) -> Column:
    return c.isNotNull() & (c > 0)


def implied(odds: Column) -> Column:
    """1 / odds for positive odds, else NULL."""
    return F.when(positive(odds), 1.0 / odds)
