"""Filling missing model inputs with statistics of the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_median(train: DataFrame, column: str, approximate: bool = False,
               accuracy: int = 100_000) -> DataFrame:
    """A one-row frame with ``fill_value``, the median of the training rows' non-NULL values.

    The exact median of an even count is the mean of the two middle values. It
    keeps a count per distinct value; implied probabilities are rounded to three
    places, so there are at most about a thousand. ``approximate`` uses a
    quantile sketch instead, for columns with unbounded distinct values.
    """
    value = F.col(column)
    median = F.percentile_approx(value, 0.5, accuracy) if approximate else F.median(value)
    return train.agg(median.cast("double").alias("fill_value"))


def apply_fill(df: DataFrame, fill: DataFrame, column: str, filled: str) -> DataFrame:
    """Add ``fill_value`` and ``filled``: the column, or the fill value where it is NULL.

    The fill frame has exactly one row, so broadcasting it is safe at any scale.
    """
    return (df.crossJoin(F.broadcast(fill))
            .withColumn(filled, F.coalesce(F.col(column), F.col("fill_value"))))
