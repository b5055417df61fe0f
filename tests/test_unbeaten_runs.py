"""The longest runs of a team-season come from a plain maximum of numbers."""

from leaguecast.operators.reports import unbeaten_runs
from tests.test_first_matches import made_up_matches


def test_longest_run_needs_no_sorted_aggregate(spark):
    runs = unbeaten_runs(made_up_matches(spark), 31)
    assert "SortAggregate" not in runs._jdf.queryExecution().executedPlan().toString()
    for r in runs.collect():
        assert r["longest_unbeaten"] > 0 and r["unbeaten_start"] > 0
