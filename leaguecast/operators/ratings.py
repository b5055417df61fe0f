"""Elo ratings: how strong every team is, learned match by match.

Ratings depend on all earlier matches of a team, its opponents and theirs, so a
chain of opponents is rated in order of time. Teams that no chain links are rated
apart: each chain's matches go to one task, sorted by date, and pass through it
in a stream that holds the chain's ratings and one day's matches.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leaguecast.operators.components import connected_components
from leaguecast.operators.fixtures import two_known_teams

# The rating runs in Python workers; sent by value, it does not need this package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING = 1500.0
MOST_POINTS = 20.0
#: A side this much stronger is expected to score ten times as often as the other.
TENFOLD = 400.0

RATED = pa.schema([("match_date", pa.date32()), ("file_id", pa.int64()), ("line_no", pa.int64()),
                   *[(c, pa.string()) for c in ("div", "home_team", "away_team")],
                   *[(c, pa.float64()) for c in ("home_before", "home_after", "away_before", "away_after")]])


def chains_of_opponents(matches: DataFrame) -> DataFrame:
    """The matches with ``chain``: equal for all teams that meet, directly or through others."""
    home, away = [F.xxhash64("div", f"{side}_team") for side in ("home", "away")]
    chains = connected_components(matches.select(home.alias("a"), away.alias("b")))
    return matches.withColumn("node", home).join(F.broadcast(chains.withColumnRenamed("component", "chain")), "node").drop("node")


def rate_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings before and after each match's day, in ``RATED``; rows come sorted by chain and date.

    Columns in: ``chain, match_date, file_id, line_no, div, home_team, away_team`` and
    ``score``, the home side's share of the win. Changes of one day are added up and
    count from the next day on.
    """
    ratings, day, now = defaultdict(lambda: START_RATING), [], None

    def settled() -> list[tuple]:
        before = [(ratings[div, home], ratings[div, away]) for _, _, _, div, home, away, _ in day]
        for (*_, div, home, away, score), (own, other) in zip(day, before):
            change = MOST_POINTS * (score - 1 / (1 + 10 ** ((other - own) / TENFOLD)))
            ratings[div, home] += change
            ratings[div, away] -= change
        return [(*row[:-1], own, ratings[row[3], row[4]], other, ratings[row[3], row[5]]) for row, (own, other) in zip(day, before)]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), RATED.types)], schema=RATED)

    for batch in batches:
        done = []
        for chain, *row in zip(*[c.to_pylist() for c in batch.columns]):
            if (chain, row[0]) != now:
                done += settled()
                day = []
                if now is None or chain != now[0]:
                    ratings.clear()
                now = chain, row[0]
            day.append(row)
        if done:
            yield rows(done)
    if day:
        yield rows(settled())


def rated_matches(staged: DataFrame) -> DataFrame:
    """One row per decided match, in ``RATED``: both sides' ratings before its date and after all of that day's matches.

    Teams start at ``START_RATING`` in a division and keep their rating across
    seasons. Repeated matches count each time; matches without division, date,
    result or two different teams are left out.
    """
    usable = staged.where(F.col("div").isNotNull() & F.col("match_date").isNotNull() & two_known_teams()
                          & F.col("result").isin("H", "D", "A"))
    score = F.when(F.col("result") == "H", 1.0).when(F.col("result") == "D", 0.5).otherwise(0.0)
    ordered = chains_of_opponents(usable).select(
        "chain", "match_date", "file_id", "line_no", "div", "home_team", "away_team", score.alias("score")).repartition(
        "chain").sortWithinPartitions("chain", "match_date", "file_id", "line_no")
    return ordered.mapInArrow(rate_in_order, from_arrow_schema(RATED))


def elo_ratings(staged: DataFrame) -> DataFrame:
    """Two rows per match of ``rated_matches``, one for each side."""
    side = lambda name, home: F.struct(
        F.lit(home).alias("is_home"), F.col(f"{name}_team").alias("team"),
        F.col(f"{name}_before").alias("rating_before"), F.col(f"{name}_after").alias("rating_after"))
    both = F.inline(F.array(side("home", 1), side("away", 0)))
    return rated_matches(staged).select("file_id", "line_no", "div", "match_date", both).select(
        "file_id", "line_no", "is_home", "div", "match_date", "team", "rating_before", "rating_after")
