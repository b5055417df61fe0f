"""Boilerplate lines, found as templates that recur across documents.

Lines are parsed by a tree of fixed depth, as log messages are: first by their
number of tokens, then by their leading tokens. Fields that hold digits count as
variable from the start. In a leaf that many documents reach, every line that
enough documents carry is a template of its own. Rarer lines belong to a template
that they agree with in enough fields, and in most of those after the leading
ones; the fields that differ are variable too. The commonest of the rarer lines
serve as templates as well. A template that enough documents carry is
boilerplate: its lines are dropped everywhere but in the first document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import checkpointed

DEPTH = 3
MIN_DOCUMENTS = 5
MIN_AGREEMENT = 0.6


def boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH,
                      min_documents: int = MIN_DOCUMENTS, min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """Rows ``doc_id, line_no, template``: the lines to drop, numbered from 0."""
    line = F.trim(F.regexp_replace("line", r"\s+", " "))
    masked = F.regexp_replace(line, r"[^ ]*[0-9][^ ]*", "<*>")
    fields = F.split("masked", " ")
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line")).where(
        F.length(F.trim("line")) > 0).select("doc_id", "line_no", masked.alias("masked")).withColumn(
        "leaf", F.xxhash64(F.size(fields), F.slice(fields, 1, depth)))
    leaves = lines.select("leaf", "doc_id").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents)
    reached = checkpointed(lines.join(leaves.select("leaf"), "leaf").withColumn("kind", F.xxhash64("masked")))
    carriers = reached.select("leaf", "kind", "doc_id").distinct()
    kinds = checkpointed(reached.select("leaf", "kind", "masked").distinct().join(
        carriers.groupBy("leaf", "kind").agg(F.count(F.lit(1)).alias("n")), ["leaf", "kind"]))
    recurs = F.col("n") >= min_documents
    alike = kinds.where(recurs).select("leaf", "kind", F.col("masked").alias("template")).unionByName(
        _alike(kinds, recurs, depth, min_agreement))
    spread = alike.join(carriers, ["leaf", "kind"]).select("leaf", "template", "doc_id").distinct().groupBy(
        "leaf", "template").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_documents)
    widest = alike.join(spread, ["leaf", "template"]).groupBy("leaf", "kind").agg(
        F.max(F.struct("documents", "template"))["template"].alias("template"))
    found = reached.select("leaf", "kind", "doc_id", "line_no").join(widest, ["leaf", "kind"])
    first = found.groupBy("leaf", "template").agg(F.min("doc_id").alias("first_id"))
    return found.join(first, ["leaf", "template"]).where(~F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "doc_id", "line_no", "template")


def _alike(kinds: DataFrame, recurs: Column, depth: int, min_agreement: float) -> DataFrame:
    """Rows ``leaf, kind, template``: the templates that each line too rare to be one agrees with.

    Of lines that agree in more than half of the fields after the leading ones, some
    pair of neighbouring fields is equal, so only lines that share a pair are compared.
    """
    fields = F.split("masked", " ")
    at = F.sequence(F.lit(depth), F.greatest(F.size(fields) - 1, F.lit(depth)), F.lit(2))
    pairs = kinds.select("leaf", "kind", "n", F.explode(F.transform(
        at, lambda i: F.xxhash64(i, F.get(fields, i), F.get(fields, i + 1)))).alias("pair"))
    rare = pairs.where(~recurs)
    commonest = rare.groupBy("leaf", "pair").agg(F.max(F.struct("n", "kind"))["kind"].alias("like"))
    likes = pairs.where(recurs).select("leaf", "pair", F.col("kind").alias("like")).unionByName(commonest)
    near = rare.join(likes, ["leaf", "pair"]).select("leaf", "kind", "like").distinct()
    texts = kinds.select("leaf", "kind", "masked")
    return near.join(texts, ["leaf", "kind"]).join(
        texts.select("leaf", F.col("kind").alias("like"), F.col("masked").alias("template")), ["leaf", "like"]).where(
        _agrees(depth, min_agreement)).select("leaf", "kind", "template")


def _agrees(depth: int, min_agreement: float) -> Column:
    """Whether ``masked`` and ``template``, lines of one leaf, agree in enough fields.

    All lines of a leaf share the leading fields, so more than half of the others must agree too.
    """
    fields = F.split("masked", " ")
    differs = F.zip_with(fields, F.split("template", " "), lambda a, b: (a != b).cast("int"))
    different = F.aggregate(differs, F.lit(0), lambda n, x: n + x)
    others_agree = (different == 0) | (different * 2 < F.size(fields) - depth)
    return others_agree & (F.size(fields) - different >= F.size(fields) * min_agreement)


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_dropped, dropped`` (line numbers, in order).

    NULL text has no lines and loses none; blank lines always stay. Repeated
    rows of a document are one document. An empty table gives no rows; other
    columns are ignored. ``without_lines`` gives a text without its dropped lines.
    """
    found = boilerplate_lines(docs, id_col, text_col, **settings).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("line_no")).alias("dropped")).withColumnRenamed("doc_id", "found_id")
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(
        F.regexp_count(text_col, F.lit("\n")) + 1, F.lit(0)).cast("long").alias("n_lines"))
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    return sizes.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", "n_lines", F.size(dropped).cast("long").alias("n_dropped"), dropped.alias("dropped"))


def without_lines(text: str, dropped: str) -> Column:
    """The text in column ``text`` without the lines numbered in array column ``dropped``."""
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i))
    return F.array_join(kept, "\n")
