"""Error metrics of predictions against labels, as grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mae(label: str, prediction: str) -> Column:
    return F.avg(F.abs(F.col(label) - F.col(prediction)))


def r2(label: str, prediction: str) -> Column:
    """One minus mean squared error over the population variance; NULL for a constant label."""
    mse = F.avg((F.col(label) - F.col(prediction)) ** 2)
    variance = F.var_pop(F.col(label))
    return F.when(variance > 0, 1 - mse / variance)


def evaluate(scored: DataFrame, by: Sequence[str], label: str = "final_points",
             prediction: str = "prediction") -> DataFrame:
    """n, mean absolute error and R squared per group of scored rows."""
    rows = scored.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), mae(label, prediction).alias("mae"),
                                 r2(label, prediction).alias("r2"))


def split_sizes(df: DataFrame, split: str = "split") -> DataFrame:
    """Rows per split value."""
    return df.groupBy(split).agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order: a bounded look at a modelling set."""
    return df.orderBy(*keys).limit(n)
