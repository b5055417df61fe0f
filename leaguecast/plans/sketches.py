"""Approximate counts and quantiles from mergeable sketches, cheap enough for every refresh.

Sketches are built per partition and merged, so a division holding a large
share of all matches adds one sketch per executor, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.functions.names import normalise_person
from leaguecast.plans.standings import load_staged

# HyperLogLog precision: 2**14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_team_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct teams and referees per division, with the exact match count."""
    staged = load_staged(spark, base_dir, ("div", "home_team", "away_team", "referee"))
    teams = F.hll_union(F.hll_sketch_agg("home_team", HLL_LG_K), F.hll_sketch_agg("away_team", HLL_LG_K))
    referees = F.hll_sketch_agg(normalise_person(F.col("referee")), HLL_LG_K)
    return staged.groupBy("div").agg(
        F.hll_sketch_estimate(teams).alias("teams"),
        F.hll_sketch_estimate(referees).alias("referees"),
        F.count(F.lit(1)).alias("matches"))


def approx_goal_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of goals per match and of home implied probability per division."""
    staged = load_staged(spark, base_dir, ("div", "home_goals", "away_goals", "avg_close_home_odds"))
    goals = F.when(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull(),
                   F.col("home_goals") + F.col("away_goals")).cast("double")
    odds = F.col("avg_close_home_odds")
    prob = F.when(odds > 0, 1.0 / odds)
    levels = F.array(*[F.lit(x) for x in QUANTILE_LEVELS])
    per_div = staged.groupBy("div").agg(
        F.percentile_approx(goals, levels, QUANTILE_ACCURACY).alias("goals"),
        F.percentile_approx(prob, levels, QUANTILE_ACCURACY).alias("probs"))
    return per_div.select("div", F.posexplode(levels).alias("i", "level"), "goals", "probs").select(
        "div", "level", F.col("goals")[F.col("i")].alias("goals_q"), F.col("probs")[F.col("i")].alias("prob_q"))
