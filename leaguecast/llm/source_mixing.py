"""Mixing sources to target weights: copy counts by weighted pivotal rounding on a reduction tree.

A source with target ``t`` and size ``s`` wants ``t / s`` copies of each of its
documents. The whole part is taken as it is; the fractional parts are rounded
together. Two fractional documents are paired and words move from one to the
other, in a random direction with the right odds, until one of the two is taken
whole or not at all. Every step keeps the source's expected and total words.
Pairs are worked off in small groups, each leaving one fractional document for
the next level of the tree, so no task sees a whole source. What rounding a
source's very last document missed is made up by switching a document or two
of about that size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import checkpointed, with_rank

GROUP_ROWS = 64
MAX_REPEATS = 3.0
#: Documents per source that may be switched to make up for the last rounding.
SWITCHES = 2
SEED = 42

ITEM = "struct<doc_id:{id},size:bigint,x:double,u:double>"


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source: ``source, source_size, target``, the words the mix should take.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the total size by weight. A target stops at ``max_repeats`` times the
    source's size; the excess is shared again by weight until none is above.
    """
    totals = with_rank(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), [],
                       [F.col("source").asc_nulls_last()], "rank")
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    totals = checkpointed(totals.select(
        "source", "source_size", F.get(pattern, (F.col("rank") - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * max_repeats).alias("most")))
    per_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * per_weight >= F.col("most")
        row = totals.agg(
            F.sum("source_size").alias("total"), F.count(F.when(above, 1)).alias("full"),
            F.sum(F.when(above, F.col("most"))).alias("fixed"), F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, per_weight = row["full"], ((row["total"] or 0) - (row["fixed"] or 0.0)) / row["open"]
    return totals.select("source", "source_size",
                         F.least(F.col("weight") * per_weight, F.col("most")).alias("target"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _pair_off(items: Column, item_type: str) -> Column:
    """Round a group's fractional documents in turn; returns the decided ones and the one left over."""
    start = F.struct(F.lit(None).cast(item_type).alias("left"),
                     F.array().cast(f"array<struct<item:{item_type},taken:int>>").alias("done"))

    def step(state: Column, new: Column) -> Column:
        old = state["left"]
        a, b = old["size"], new["size"]
        up, down = F.least((1 - old["x"]) * a, new["x"] * b), F.least(old["x"] * a, (1 - new["x"]) * b)
        raise_old = new["u"] * (up + down) < down
        old_first = F.when(raise_old, (1 - old["x"]) * a <= new["x"] * b).otherwise(old["x"] * a <= (1 - new["x"]) * b)
        moved = F.when(raise_old, up).otherwise(-down)
        keep_new = new.withField("x", F.greatest(F.lit(0.0), F.least(F.lit(1.0), new["x"] - moved / b)))
        keep_old = old.withField("x", F.greatest(F.lit(0.0), F.least(F.lit(1.0), old["x"] + moved / a)))
        decided = F.struct(F.when(old_first, old).otherwise(new).alias("item"),
                           (old_first == raise_old).cast("int").alias("taken"))
        return F.when(old.isNull(), F.struct(new.alias("left"), state["done"].alias("done"))).otherwise(
            F.struct(F.when(old_first, keep_new).otherwise(keep_old).alias("left"),
                     F.array_append(state["done"], decided).alias("done")))

    return F.aggregate(items, start, step)


def _make_up(decided: DataFrame, rates: DataFrame) -> DataFrame:
    """Switch one document per source, of about the size by which the source misses its rounded part."""
    missed = decided.groupBy("source").agg(F.sum(F.col("taken") * F.col("size")).alias("got")).join(
        rates, F.col("source").eqNullSafe(F.col("rate_source"))).select(
        "rate_source", (F.col("x") * F.col("source_size") - F.col("got")).alias("missed"))
    beside = decided.join(missed, F.col("source").eqNullSafe(F.col("rate_source")))
    left = F.abs(F.abs("missed") - F.col("size"))
    fitting = beside.where((left < F.abs("missed")) & (F.col("taken") == (F.col("missed") < 0).cast("int")))
    switched = fitting.groupBy("rate_source").agg(F.min(F.struct(left.alias("left"), "doc_id", "size")).alias("switch"))
    switch = F.col("source").eqNullSafe(F.col("rate_source")) & F.col("doc_id").eqNullSafe(F.col("switch.doc_id")) & (
        F.col("size") == F.col("switch.size"))
    taken = F.when(F.col("switch").isNotNull(), 1 - F.col("taken")).otherwise(F.col("taken"))
    return decided.join(switched, switch, "left").select("doc_id", "source", "size", taken.alias("taken"))


def numbered_copies(rows: DataFrame) -> DataFrame:
    """The rows with ``copy``: 1, 2, ... for equal ones, in whatever order or place they come.

    Equal rows are counted first, so a row that a large share of the table repeats
    costs one partial count per task; the counts are then spread out in blocks.
    """
    counted, block = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")), 1 << 16
    blocks = counted.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(block).cast("long"))))
    last = F.least(F.col("first") + block - 1, F.col("copies"))
    return blocks.select(*rows.columns, F.explode(F.sequence("first", last)).alias("copy"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: float = MAX_REPEATS, seed: int = SEED,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies, taken``.

    ``copies`` is how often the mix takes the document and ``taken`` its words
    times that. A document without words (NULL or empty text) has size 0 and
    gets the whole part of its source's rate. NULL is a source of its own. The
    same documents and seed give the same mix. Repeated rows are separate
    documents; an empty table gives no rows; other columns are ignored.
    """
    # Repeated rows are told apart by their copy's number, so they are dealt into groups like any other rows.
    sizes = checkpointed(numbered_copies(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))).select(
        F.struct("doc_id", "copy").alias("doc_id"), "source", "size"))
    item_type = ITEM.format(id=dict(sizes.dtypes)["doc_id"])
    targets = source_targets(sizes, weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.select(F.col("source").alias("rate_source"), "source_size", "target",
                           F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("x"))
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("rate_source"))).drop("rate_source")
    fractional = (F.col("size") > 0) & (F.col("x") > 0)
    columns = ["doc_id", "source", "size"]
    open_items = rated.where(fractional).select(*columns, "x")
    most = open_items.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    decided, level = [rated.where(~fractional).select(*columns, F.lit(0).alias("taken"))], 0
    while most > 0:
        groups = -(-most // group_rows)
        level += 1
        keyed = open_items.select(
            "source", F.pmod(F.xxhash64(F.col("doc_id"), F.col("size"), F.lit(seed + level)), F.lit(groups)).alias("group"),
            F.struct("doc_id", "size", "x", _uniform(F.col("doc_id"), F.col("size"), F.lit(seed - level)).alias("u"))
            .cast(item_type).alias("item"), (-F.col("size")).alias("by_size"))
        # Large documents first, so what a group leaves over is small.
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("by_size", "item"))), lambda r: r["item"])
        rounded = checkpointed(keyed.groupBy("source", "group").agg(ordered.alias("items")).select(
            "source", _pair_off(F.col("items"), item_type).alias("state")))
        done = rounded.select("source", F.explode("state.done").alias("d"))
        decided.append(done.select("d.item.doc_id", "source", "d.item.size", "d.taken"))
        open_items = rounded.select("state.left.doc_id", "source", "state.left.size", "state.left.x", "state.left.u")
        if groups == 1:
            decided.append(open_items.select(*columns, (F.col("u") < F.col("x")).cast("int").alias("taken")))
            break
        open_items, most = open_items.drop("u"), groups
    rounded_docs = checkpointed(reduce(DataFrame.unionByName, decided))
    for _ in range(SWITCHES):
        rounded_docs = checkpointed(_make_up(rounded_docs, rates))
    copies = F.col("whole") + F.col("taken")
    return rounded_docs.join(rates, F.col("source").eqNullSafe(F.col("rate_source"))).select(
        "doc_id.doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
