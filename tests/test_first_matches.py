"""First matches of team-seasons, however many rows one of them has."""

from pyspark.sql import functions as F

from leaguecast.operators.reports import rolling_venue_form
from leaguecast.operators.team_matches import first_matches, with_matchday


def made_up_matches(spark):
    """Made-up team-matches: 300 rows of a team without a name, 40 of each of five others."""
    team = F.when(F.col("id") >= 300, (F.col("id") % 5).cast("string"))
    return spark.range(500).select(
        F.lit("D").alias("div"), F.lit("2020/21").alias("season"), team.alias("team"),
        F.date_add(F.lit("2020-08-01").cast("date"), (F.col("id") * 7 % 90).cast("int")).alias("match_date"),
        (F.col("id") % 2).cast("int").alias("is_home"), F.lit("X").alias("opponent"), F.lit(1).alias("file_id"),
        F.col("id").alias("line_no"), (F.col("id") % 3 == 0).cast("int").alias("win"),
        (F.col("id") % 3 == 1).cast("int").alias("draw")).repartition(4)


def test_first_matches_are_the_same_for_crowded_teams(spark):
    tm = made_up_matches(spark)
    expected = sorted(map(str, with_matchday(tm).where("matchday <= 31").select("team", "line_no", "matchday").collect()))
    for crowded_rows in (0, 100, 10_000):
        got = first_matches(tm, 31, crowded_rows).select("team", "line_no", "matchday").collect()
        assert sorted(map(str, got)) == expected


def test_rows_are_moved_before_they_are_sorted(spark):
    plan = first_matches(made_up_matches(spark), 31)._jdf.queryExecution().optimizedPlan().toString()
    # The window over all rows comes first in the plan; right below it, rows are dealt out, not sorted.
    assert plan.index("RepartitionByExpression") < plan.index("Union")


def test_venue_form_is_the_same_for_crowded_teams(spark):
    tm = made_up_matches(spark).withColumn("points", F.col("win") * 3 + F.col("draw"))
    plain = rolling_venue_form(tm, 31)
    # No rows are written aside where no team-season is crowded.
    assert "LogicalRDD" not in plain._jdf.queryExecution().optimizedPlan().toString()
    expected = sorted(map(str, plain.collect()))
    assert len(expected) == 500
    for crowded_rows in (0, 100):
        assert sorted(map(str, rolling_venue_form(tm, 31, crowded_rows=crowded_rows).collect())) == expected
