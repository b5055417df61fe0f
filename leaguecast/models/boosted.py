"""Gradient-boosted regression trees on the tree inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.config import DEFAULT, ForecastConfig

# Trees split on order only; a value below every real input stands for
# "missing", so missing values always go with the lowest ones.
MISSING = -1.0e6

#: Partitions of the training rows, whatever the session's settings.
FIT_PARTITIONS = 32


def with_missing_marked(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING)) for c in inputs})


def fit_boosted(train: DataFrame, inputs: Sequence[str], label: str = "final_points",
                cfg: ForecastConfig = DEFAULT, trees: int | None = None) -> PipelineModel:
    """Squared-error boosting: ``cfg.boosted_trees`` trees of depth ``cfg.boosted_depth``."""
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       maxIter=trees if trees is not None else cfg.boosted_trees,
                       maxDepth=cfg.boosted_depth, stepSize=cfg.boosted_rate, seed=cfg.seed,
                       lossType="squared", subsamplingRate=1.0, featureSubsetStrategy="all")
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=list(inputs), outputCol="features"), gbt])
    prepared = with_missing_marked(train, inputs).withColumn(label, F.col(label).cast("double"))
    # Split points come from a sample of rows taken by partition, so a fixed layout makes refits agree.
    fixed = [label, *inputs]
    return pipeline.fit(prepared.select(*fixed).repartition(FIT_PARTITIONS, *fixed).sortWithinPartitions(*fixed))


def predict_boosted(model: PipelineModel, df: DataFrame, inputs: Sequence[str],
                    keep: Sequence[str]) -> DataFrame:
    return model.transform(with_missing_marked(df, inputs)).select(*keep, "prediction")
