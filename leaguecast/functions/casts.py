"""Typing of raw season-file text: counts, odds, dates and season labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_count(c: Column, name: str = "count") -> Column:
    """Integer text to bigint; NULL stays NULL; any other text fails the job.

    The failure is explicit so it does not depend on the session's ANSI setting.
    """
    parsed = c.try_cast("long")
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"not an integer {name}: "), c))).otherwise(parsed)


def as_count_lenient(c: Column) -> Column:
    """Numeric text rounded half away from zero to bigint; NaN or other text gives NULL."""
    numeric = c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")
    return F.when(numeric, F.round(c.try_cast("double")).try_cast("long"))


def as_odds(c: Column) -> Column:
    """Decimal odds text to double; unparseable text gives NULL."""
    return c.try_cast("double")


def as_odds_strict(c: Column, name: str = "odds") -> Column:
    """Decimal odds text to double; NULL stays NULL; any other text fails the job."""
    good = c.isNull() | c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(good, c.try_cast("double")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a number in {name}: "), c)))


def parse_match_date(c: Column) -> Column:
    """Parse dd/mm/yy, dd/mm/yyyy or yyyy-mm-dd; anything else is NULL.

    Two-digit years of 50 or more belong to the 1900s, the rest to the 2000s.
    """
    two_digit = F.try_to_date(c, "dd/MM/yy")
    two_digit = F.when(F.year(two_digit) >= 2050, F.add_months(two_digit, -1200)).otherwise(two_digit)
    return F.coalesce(F.try_to_date(c, "dd/MM/yyyy"), F.try_to_date(c, "yyyy-MM-dd"),
                      F.when(c.rlike(r"^\d\d/\d\d/\d\d$"), two_digit))


def season_code(file_name: Column) -> Column:
    """The four digits just before ``.csv`` in a season file name, e.g. ``1516``."""
    code = F.regexp_extract(file_name, r"(\d{4})\.csv$", 1)
    return F.when(code != "", code)


def season_from_code(code: Column) -> Column:
    """``1516`` to ``2015/16``; first digits of 50 or more mean the 1900s."""
    first = F.substring(code, 1, 2)
    century = F.when(first.cast("int") >= 50, F.lit("19")).otherwise(F.lit("20"))
    return F.when(code.isNotNull(), F.concat(century, first, F.lit("/"), F.substring(code, 3, 2)))


def season_start_year(season: Column) -> Column:
    """The start year of a ``YYYY/YY`` season label, as an int."""
    return F.substring(season, 1, 4).try_cast("int")
