"""Jobs that apply the text operations to the tables of one folder.

Each takes a session and a folder with ``documents``, ``labels``, ``benchmark``,
``pages`` and ``conversations`` (Parquet, named ``<table>.parquet``), reads all
rows and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm import (
    conversations,
    decontamination,
    exact_dedup,
    language_id,
    licences,
    line_templates,
    page_text,
    repeated_passages as passages,
    simhash,
    source_mixing,
    token_alignment,
    toxicity,
    whitening,
)
from leaguecast.sources.tables import read_table


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is in one of ``folds`` held-out folds, by the CRC-32 of its identifier as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts, and the group's size."""
    return exact_dedup.exact_copies(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return source_mixing.mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and items of the benchmark that every document repeats."""
    found = decontamination.benchmark_overlap(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model, fitted on labelled documents outside the held-out quarter."""
    return toxicity.train(docs, read_table(spark, base_dir, "labels"), ~in_fold("doc_id", 4, 2))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    return toxicity.score(docs, toxicity_model(spark, docs, base_dir)).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are cut."""
    return passages.remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    return language_id.classify(docs, language_id.train(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def boilerplate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boilerplate lines that every document loses."""
    return line_templates.drop_boilerplate(read_table(spark, base_dir, "documents"))


def training_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, in chat markup."""
    return conversations.render(read_table(spark, base_dir, "conversations"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.main_text(read_table(spark, base_dir, "pages"), page_text.train())


def token_links(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How every document's tokens of two tokenizers align, and how common its links between them are.

    The tokenizers' files are in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        read_table(spark, base_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding on its first 32 whitened components, one row per component."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", whitening.integer_vector("embedding").alias("x"))
    found = whitening.whiten(vectors)
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return found.select("vec_id", "n", "deviation", "identity_error", both).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation",
        F.col("of.whitened").alias("whitened"), F.col("of.explained").alias("explained"), "identity_error")


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and labels of every document, and how much its notices restrict reuse."""
    found = licences.scan_licences(read_table(spark, base_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"), joined(F.col("places.label")).alias("base_labels"),
        joined(F.col("licences")).alias("labels"), F.col("restriction").alias("score"), "expressions")
