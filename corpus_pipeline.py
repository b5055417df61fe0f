"""The corpus pipeline: filter, de-duplicate, decontaminate and mix a table of documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and works
on everything the step before it kept; ``run`` writes every step's result to the
cluster's shared folder and reads it back, so a lost executor costs one step at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm import decontamination, exact_dedup, jobs, simhash, source_mixing, toxicity
from leaguecast.sources.sinks import new_version
from leaguecast.sources.tables import read_table
from leaguecast.session import table_path


#: Tells every row apart, also rows that share an identifier or have none; ordered by identifier first.
ROW_ID = "row_id"


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject, each with the ``row_id`` that later steps go by."""
    whole = docs.select("text", F.struct(*docs.columns).alias("row"))
    scored = toxicity.score(whole, jobs.toxicity_model(spark, docs, base_dir), id_col="row")
    return scored.where("predicted = 0").select("doc_id.*").withColumn(
        ROW_ID, F.struct("doc_id", F.monotonically_increasing_id().alias("row")))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_id`` is not in ``found``, an operator's outcome."""
    return docs.join(found.select(F.col("doc_id").alias(ROW_ID)), ROW_ID, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_copies(docs, id_col=ROW_ID).where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicates(docs, id_col=ROW_ID).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = decontamination.benchmark_overlap(docs, read_table(spark, base_dir, "benchmark"), id_col=ROW_ID)
    return _without(docs, found.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks, numbered by ``copy``."""
    copies = source_mixing.mix_sources(docs, id_col=ROW_ID).where("copies > 0").select(
        F.col("doc_id").alias(ROW_ID), "copies")
    return docs.join(copies, ROW_ID).select(
        *[c for c in docs.columns if c != ROW_ID], F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the training mix."""
    docs = read_table(spark, base_dir, "documents")
    folder = table_path(spark, f"corpus_pipeline/{new_version()}")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
