"""Exact de-duplication: a tree merges runs of text digests, keeping one identifier per text.

Documents are dealt into ``runs`` runs by a hash of their identifier. A run holds
one row per digest: the identifier that stays, and how many documents have the
text. Rounds merge ``fan_in`` runs at a time until one run is left; each merge
combines equal digests before and after its shuffle, so a text that a large
share of all documents carry is at most ``fan_in`` rows at any node. The
outcome then goes back down the same tree, so no join key gathers more than one
run's copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import checkpointed

RUNS = 1024
FAN_IN = 32


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
                 runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: its identifier, the one that stays, the group's size and the text's digest.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when their bytes are; a match is verified on SHA-256 and byte length. NULL
    text counts as empty. ``keep`` is "largest" or "smallest". Rows repeated
    with their identifier all get the same outcome and each counts in
    ``group_size``; rows without an identifier never stay while another copy has
    one. An empty table gives no rows, and other columns are ignored.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    leaves = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(runs)).alias("run")))
    text_key = ["digest", "n_bytes"]
    levels = [leaves.groupBy("run", *text_key).agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))]
    width = runs
    while width > 1:
        width = -(-width // fan_in)
        levels.append(levels[-1].withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", *text_key).agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    outcome = levels.pop()
    for level in reversed(levels):
        members = level.select("run", *text_key, F.floor(F.col("run") / fan_in).alias("parent"))
        outcome = members.join(outcome.withColumnRenamed("run", "parent"), ["parent", *text_key]).drop("parent")
    outcome = leaves.join(outcome, ["run", *text_key])
    return outcome.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
