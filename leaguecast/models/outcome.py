"""Chances of a home win, a draw and an away win, from what was known before the match."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("H", "D", "A")
CHANCES = ("home_win", "draw", "away_win")
INPUTS = ("rating_gap", "points_gap", "goals_gap")

#: A season's averages count fully only after many matches: this many average ones are added to them.
PRIOR_MATCHES = 5
#: Partitions of the training rows, whatever the session's settings.
FIT_PARTITIONS = 32


def strength_gaps(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """``records`` of both sides before a match, with how far the home side is ahead in each of ``INPUTS``.

    ``ratings`` has ``home_before`` and ``away_before`` per file_id and line_no.
    """
    def gap(average: str):
        home, away = [F.coalesce(F.col(f"{s}_{average}"), F.lit(0.0)) * F.col(f"{s}_played") / (F.col(f"{s}_played") + PRIOR_MATCHES)
                      for s in ("home", "away")]
        return home - away

    rated = ratings.select("file_id", "line_no", ((F.col("home_before") - F.col("away_before")) / 100).alias("rating_gap"))
    return records.join(rated, ["file_id", "line_no"]).withColumns(
        {"points_gap": gap("ppg"), "goals_gap": gap("gd_per_game")})


def fit_outcomes(matches: DataFrame) -> PipelineModel:
    """Multinomial logistic regression of ``result`` on ``INPUTS``.

    One match of equal sides is added for each outcome, so that every outcome keeps a
    chance, also with few or no matches to learn from. Rows have a fixed layout, so
    that the same matches give the same model.
    """
    label = F.array_position(F.array(*map(F.lit, OUTCOMES)), F.col("result")) - 1
    known = matches.select(*INPUTS, label.cast("double").alias("label"))
    equal = matches.sparkSession.createDataFrame([(0.0, 0.0, 0.0, float(i)) for i in range(len(OUTCOMES))], known.schema)
    columns = [*INPUTS, "label"]
    rows = known.union(equal).repartition(FIT_PARTITIONS, *columns).sortWithinPartitions(*columns)
    return Pipeline(stages=[VectorAssembler(inputCols=list(INPUTS), outputCol="features"),
                            LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50)]).fit(rows)


def outcome_chances(model: PipelineModel, matches: DataFrame) -> DataFrame:
    """The matches with ``CHANCES``, which sum to 1."""
    scored = model.transform(matches).withColumn("chances", vector_to_array("probability"))
    return scored.select(*matches.columns, *[F.col("chances")[i].alias(c) for i, c in enumerate(CHANCES)])
