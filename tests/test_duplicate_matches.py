"""Matches listed twice are compared by a digest of their values."""

from leaguecast.plans.ingest import duplicate_matches


def test_duplicates_are_compared_without_sorting_whole_rows(spark, data_root):
    found = duplicate_matches(spark, f"{data_root}/sf0.001")
    assert "min(struct(" not in found._jdf.queryExecution().executedPlan().toString()
