"""Reproducible evaluation splits that depend only on row keys and a seed.

A split takes exactly the k rows with the smallest key hash. Ranking all rows
in one window would put every row in one task, so rows are first counted per
hash bucket (the first 16 bits of the hash). The bucket table has at most 65,536
rows whatever the data size; its running counts tell each row's bucket how many
rows rank before it, and rows are ranked only within their own bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, TEAM_SEASON_KEYS, ForecastConfig

BUCKET_HEX_DIGITS = 4


def key_hash(keys: Sequence[str], seed: int) -> Column:
    """Hex md5 of the seed and the keys: uniform, and the same on every engine and run."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


def flag_smallest_hashes(df: DataFrame, keys: Sequence[str], seed: int,
                         how_many: Callable[[Column], Column], flag: str,
                         keep_total: bool = False) -> DataFrame:
    """Add boolean ``flag``: true for the ``how_many(n)`` rows with the smallest key hash.

    Ties in the hash fall back to the keys, so the choice is a total order and
    does not depend on partitioning or input order. ``keep_total`` keeps the
    row count n in column ``_n``.
    """
    hashed = (df.withColumn("_hash", key_hash(keys, seed))
              .withColumn("_bucket", F.conv(F.substring("_hash", 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")))
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    # The bucket table is bounded by 16 ** BUCKET_HEX_DIGITS rows, so one window over it is cheap.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    stats = counts.select("_bucket", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_before"),
                          F.sum("_rows").over(Window.partitionBy()).alias("_n"))
    stats = stats.withColumn("_k", how_many(F.col("_n")))
    ranked = hashed.join(F.broadcast(stats), "_bucket")
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *keys))
    dropped = ["_hash", "_bucket", "_before", "_k"] + ([] if keep_total else ["_n"])
    return ranked.withColumn(flag, (F.col("_before") + in_bucket) <= F.col("_k")).drop(*dropped)


def test_rows_for(fraction: float) -> Callable[[Column], Column]:
    return lambda n: F.ceil(n * F.lit(fraction)).cast("long")


def holdout_split(df: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEYS,
                  cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows 'test', the rest 'train'."""
    flagged = flag_smallest_hashes(df, keys, cfg.seed, test_rows_for(cfg.test_fraction), "_test")
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def auto_split_rows(cfg: ForecastConfig = DEFAULT) -> Callable[[Column], Column]:
    """Evaluation rows for n training rows: none, a fraction, or a fixed number."""
    def rows(n: Column) -> Column:
        return (F.when(n < cfg.auto_split_min_rows, F.lit(0).cast("long"))
                .when(n <= cfg.auto_split_max_fraction_rows, F.ceil(n * F.lit(cfg.test_fraction)).cast("long"))
                .otherwise(F.lit(cfg.auto_split_fixed_rows).cast("long")))
    return rows


def auto_split_policy(n: Column, cfg: ForecastConfig = DEFAULT) -> Column:
    return (F.when(n < cfg.auto_split_min_rows, "none")
            .when(n <= cfg.auto_split_max_fraction_rows, "fraction").otherwise("fixed"))


def auto_split(df: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEYS,
               cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Add ``split`` ('train' or 'eval') and ``policy`` chosen from the number of rows."""
    flagged = flag_smallest_hashes(df, keys, cfg.seed, auto_split_rows(cfg), "_eval", keep_total=True)
    return (flagged.withColumn("split", F.when(F.col("_eval"), "eval").otherwise("train"))
            .withColumn("policy", auto_split_policy(F.col("_n"), cfg)).drop("_eval", "_n"))
