"""Staged matches reject bad text in every strict count column, returned or not."""

import pytest
from pyspark.sql import functions as F

from leaguecast.plans.standings import staged_matches, staged_odds


def test_bad_card_count_fails_the_job(spark, data_root, tmp_path):
    """One made-up bad value in a column that the job does not return."""
    for name in ("match_rows", "season_files", "divisions"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "match_rows":
            assert staged_matches(spark, f"{data_root}/sf0.001").count() > 0
            table = table.withColumn("hy", F.lit("x"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="not an integer hy"):
        staged_matches(spark, str(tmp_path)).collect()


def test_bad_odds_fail_the_job_whichever_columns_are_read(spark, data_root, tmp_path):
    """One made-up decimal comma in closing draw odds, while only the line numbers are read."""
    for name in ("match_rows", "season_files", "divisions"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "match_rows":
            table = table.withColumn("pscd", F.lit("1,85"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="not a number in pscd: 1,85"):
        staged_odds(spark, str(tmp_path)).select("line_no").collect()
