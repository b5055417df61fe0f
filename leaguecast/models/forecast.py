"""Forecast tables: rounded predictions, points remaining and positions within division."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import with_rank


def round_half_up(c: Column) -> Column:
    """Whole points, halves away from zero (52.5 gives 53)."""
    return F.round(c, 0)


def round_half_even(c: Column) -> Column:
    """Whole points, halves to even (52.5 gives 52)."""
    return F.bround(c, 0)


def predicted_table(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Forecast final table per division.

    The shown prediction is rounded half away from zero; positions rank the
    unrounded prediction, so 53.4 ranks above 52.6 though both show 53.
    """
    rounded = round_half_up(F.col(prediction))
    table = scored.select("div", "team", "current_points", F.col(prediction).alias("_prediction"),
                          rounded.alias("predicted_final_points"),
                          (rounded - F.col("current_points")).alias("predicted_points_remaining"))
    ranked = with_rank(table, ("div",), [F.desc_nulls_last("_prediction"), F.asc_nulls_last("team")],
                       "predicted_position")
    return ranked.select("div", "team", "current_points", "predicted_final_points",
                         "predicted_points_remaining", "predicted_position")


def comparison_table(boosted: DataFrame, linear: DataFrame) -> DataFrame:
    """Two forecasts joined on (div, team), never by row order, ranked by the boosted one.

    ``boosted`` has div, team, current_points and boosted_prediction (rounded half
    to even); ``linear`` has div, team and linear_prediction. Keys compare
    null-safely: (div, team) is unique within a season, a NULL team included.
    """
    b, l_ = boosted.alias("b"), linear.alias("l")
    cond = F.col("b.div").eqNullSafe(F.col("l.div")) & F.col("b.team").eqNullSafe(F.col("l.team"))
    both = b.join(l_, cond, "left").select("b.*", "l.linear_prediction")
    ranked = with_rank(both, ("div",), [F.desc_nulls_last("boosted_prediction"), F.asc_nulls_last("team")],
                       "position")
    return ranked.select("div", "team", "position", "current_points", "boosted_prediction", "linear_prediction")
