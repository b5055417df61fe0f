"""Loading season CSVs with changing headers, and refreshing the spine incrementally."""

import os
import tempfile

from pyspark.sql import functions as F

from leaguecast.plans import pipeline, refresh
from tests.compare import assert_same_rows, scale_dir, spark_rows
from tests.test_plans import plan_text

# Made-up season files: the second adds a column in the middle and ends with a blank line.
FIRST = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\nTST1,10/08/24,A,B,2,0,H\nTST1,17/08/24,B,A,1,1,D\n"
SECOND = ("Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,AS\nTST1,2025-08-09,15:00,A,B,1,0,H,12.0\n"
          "TST1,2025-08-16,,\"C, United\",A,0,0,D,x\n,,,,,,,,\n")


def write_files(folder):
    for file_id, name, text in ((1, "tst1_2425.csv", FIRST), (2, "tst1_2526.csv", SECOND)):
        os.makedirs(os.path.join(folder, str(file_id)), exist_ok=True)
        with open(os.path.join(folder, str(file_id), name), "w", encoding="utf-8") as fh:
            fh.write(text)


def test_refresh_equals_a_full_build_and_is_idempotent(spark):
    base = scale_dir("sf0.001")
    tables = refresh.refresh_tables(spark, f"test_refresh_{os.getpid()}_{os.urandom(4).hex()}")
    season_files = spark.read.parquet(f"{base}/season_files.parquet")
    t = refresh.default_refresh_time(season_files, 0.5)
    assert refresh.refresh_spine(spark, base, tables, up_to=t) > 0
    assert refresh.refresh_spine(spark, base, tables) > 0
    before = spark_rows(refresh.read_refreshed(spark, tables).select(*refresh.SPINE_SUMMARY_COLUMNS))
    assert refresh.refresh_spine(spark, base, tables) == 0
    after = spark_rows(refresh.read_refreshed(spark, tables).select(*refresh.SPINE_SUMMARY_COLUMNS))
    full = spark_rows(pipeline.build_feature_tables(spark, base))
    assert_same_rows(before, full)
    assert_same_rows(after, full)


def test_refresh_reads_only_the_seasons_of_new_loads(spark):
    base = scale_dir("sf0.001")
    tables = refresh.refresh_tables(spark, f"test_refresh_{os.urandom(4).hex()}")
    refresh.refresh_spine(spark, base, tables)
    pairs = spark.createDataFrame([("X", "2024/25"), ("X", None)], "div string, season string")
    lines = refresh.lines_of_seasons(spark, tables, pairs)
    assert {r[0] for r in lines.select(refresh.SEASON_FOLDER).distinct().collect()} == {"s2024/25"}
    # The season is checked against the names of folders, before any file is opened.
    scan = next(line for line in plan_text(lines).splitlines() if "PartitionFilters" in line)
    assert refresh.SEASON_FOLDER in scan.split("PartitionFilters: [")[1].split("], ")[0]


def test_rebuilding_layers_twice_gives_identical_tables(spark):
    from leaguecast.sources.sinks import read_published
    base = scale_dir("sf0.001")
    first = spark_rows(pipeline.build_feature_tables(spark, base))
    features_first = spark_rows(read_published(spark, pipeline.FEATURES_TABLE))
    second = spark_rows(pipeline.build_feature_tables(spark, base))
    features_second = spark_rows(read_published(spark, pipeline.FEATURES_TABLE))
    assert_same_rows(first, second)
    assert_same_rows(features_first, features_second)
    assert spark.table(pipeline.STAGED_VIEW).count() > 0


def test_a_refit_under_the_same_name_replaces_the_model(spark):
    from leaguecast.models import linear
    from leaguecast.models.store import load_model, save_model
    from leaguecast.operators.features import LINEAR_INPUTS, training_rows
    from leaguecast.plans import modelling
    train = training_rows(modelling.design(spark, scale_dir("sf0.001")))
    name = f"test_replace_{os.urandom(4).hex()}"
    save_model(spark, linear.fit_linear(train, LINEAR_INPUTS[:3]), name)
    save_model(spark, linear.fit_linear(train, LINEAR_INPUTS), name)
    loaded = load_model(spark, name)
    assert loaded.stages[-2].getInputCols() == [f"{c}__filled" for c in linear.usable_inputs(train, LINEAR_INPUTS)]
