"""Ratings against a plain loop over all matches of a made-up league history."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leaguecast.operators.ratings import chains_of_opponents, elo_ratings

SCHEMA = "file_id long, line_no long, div string, match_date date, home_team string, away_team string, result string"


def made_up_matches(seed=1):
    """Three leagues in two divisions, one shared by both groups that never meet, with several matches a day."""
    rng, rows = random.Random(seed), []
    for group, (div, teams) in enumerate([("D1", "ABCD"), ("D1", "WXYZ"), ("D2", "ABC")]):
        for n in range(120):
            home, away = rng.sample(teams, 2)
            date = datetime.date(2020, 1, 1) + datetime.timedelta(days=rng.randrange(40) * 20)
            rows.append((group, n, div, date, home, away, rng.choice("HDA")))
    rows += [rows[0], (9, 1, None, rows[0][3], "A", "B", "H"), (9, 2, "D1", None, "A", "B", "H"),
             (9, 3, "D1", rows[0][3], "A", "A", "D"), (9, 4, "D1", rows[0][3], "A", None, "H"), (9, 5, "D1", rows[0][3], "A", "B", None)]
    return rows


def plain_loop(rows):
    rating, out = defaultdict(lambda: 1500.0), []
    rows = [r for r in rows if None not in r and r[4] != r[5]]
    for date in sorted({r[3] for r in rows}):
        today = [r for r in rows if r[3] == date]
        before, change = dict(rating), defaultdict(float)
        for _, _, div, _, home, away, result in today:
            for own, other, s in ((home, away, "ADH".index(result) / 2), (away, home, "HDA".index(result) / 2)):
                r, q = before.get((div, own), 1500.0), before.get((div, other), 1500.0)
                change[div, own] += 20 * (s - 1 / (1 + 10 ** ((q - r) / 400)))
        for key, c in change.items():
            rating[key] += c
        for file_id, line, div, _, home, away, _ in today:
            out += [(file_id, line, int(t == home), div, date, t, before.get((div, t), 1500.0), rating[div, t]) for t in (home, away)]
    return sorted(out)


@pytest.mark.parametrize("batch", [7, 10_000])
def test_ratings_equal_a_plain_loop(spark, batch):
    rows = made_up_matches()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = sorted(map(tuple, elo_ratings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = plain_loop(rows)
    assert [r[:6] for r in found] == [r[:6] for r in expected]
    assert [x for r in found for x in r[6:]] == pytest.approx([x for r in expected for x in r[6:]], abs=1e-9)


def test_leagues_that_never_meet_are_rated_apart(spark):
    rows = [r for r in made_up_matches() if None not in r]
    chains = chains_of_opponents(spark.createDataFrame(rows, SCHEMA)).groupBy("chain").agg(
        F.array_sort(F.collect_set("file_id")).alias("leagues"))
    # The match of a team against itself, in load 9, belongs to that team's league.
    assert sorted(r["leagues"] for r in chains.collect()) == [[0, 9], [1], [2]]


def test_no_matches_give_no_ratings(spark):
    assert elo_ratings(spark.createDataFrame([], SCHEMA)).count() == 0
