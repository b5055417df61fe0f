"""Saving fitted models under a name and loading the latest one by name.

Each save writes a new version folder and records it in the manifest; loading
takes the newest version. A refit under the same name replaces the model for
every later reader without deleting the earlier files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from leaguecast.session import work_dir
from leaguecast.sources.sinks import latest_version_path, new_version, register_version


def save_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    version = new_version()
    path = f"{work_dir(spark)}/models/{name}/{version}"
    model.write().save(path)
    register_version(spark, name, "model", path, version)
    return path


def load_model(spark: SparkSession, name: str) -> PipelineModel:
    path = latest_version_path(spark, name, kind="model")
    if path is None:
        raise FileNotFoundError(f"no model saved under {name!r}")
    return PipelineModel.load(path)
