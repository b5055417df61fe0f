"""Running numbers, sums and maxima within groups, split across tasks by ranges of the order.

A window partitioned by group sends every row of a group to one task. Here rows
are range-partitioned on (group, order) instead, so a group holding a large
share of all rows is spread over many tasks by ranges of its order. Each task
numbers its rows; one small row per (group, task) block carries the block's
row count, sums and maxima; running prefixes over those block rows (a window
over at most one row per task) give every row its position and the totals of
all earlier rows, without any task holding a whole group.

The tagged rows are checkpointed once, so every reader of a block sees the
same rows even though range bounds come from a sample. Group keys may be NULL;
they are carried as explicit text and NULL-flag columns, so the block join and
the window inside each block share one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and read it back, cutting its lineage.

    Where the session has no checkpoint folder yet, the library's shared work
    folder is named as one.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class Blocks:
    """Rows tagged with their block, and the names of the columns the tagging added."""

    rows: DataFrame
    keys: list[str]

    def block_window(self) -> Window:
        """Running frame over earlier rows of the same block, in order."""
        return (Window.partitionBy(*self.keys, "_part").orderBy("_row")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def position(self) -> Column:
        """1-based position of the row in its group's order."""
        return F.col("_before_rows") + F.col("_row") - F.col("_first_row") + 1

    def running_sum(self, column: str) -> Column:
        """Sum of ``column`` over the group's rows up to and including this one (NULL skipped)."""
        within = F.sum(column).over(self.block_window())
        before = F.col(f"_before_sum_{column}")
        return F.when(within.isNull() & before.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0)))

    def running_max(self, column: str) -> Column:
        """Max of ``column`` over the group's rows up to and including this one."""
        return F.greatest(F.col(f"_before_max_{column}"), F.max(column).over(self.block_window()))

    def max_before(self, column: str) -> Column:
        """Max of ``column`` over the group's rows strictly before this one; NULL for the first."""
        earlier = (Window.partitionBy(*self.keys, "_part").orderBy("_row")
                   .rowsBetween(Window.unboundedPreceding, -1))
        return F.greatest(F.col(f"_before_max_{column}"), F.max(column).over(earlier))

    def last_flagged(self, flag: str) -> Column:
        """Position of the latest row up to this one where ``flag`` is true; NULL if none."""
        local = F.max(F.when(F.col(flag), F.col("_row"))).over(self.block_window())
        here = F.col("_before_rows") + local - F.col("_first_row") + 1
        return F.greatest(F.col(f"_before_last_{flag}"), here)

    def group_rows(self) -> Column:
        return F.col("_group_rows")

    def drop_tags(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in df.columns if c.startswith("_")])


def ordered_blocks(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                   sums: Sequence[str] = (), maxes: Sequence[str] = (), flags: Sequence[str] = ()) -> Blocks:
    """Tag rows with range blocks and the prefixes of ``sums``, ``maxes`` and ``flags`` from earlier blocks.

    For each boolean column in ``flags`` the prefix is the position of the latest
    earlier row where it is true.

    ``order`` must be a total order within each group, so positions do not
    depend on partitioning or on the order rows arrive in.
    """
    keys = []
    for i, g in enumerate(group):
        df = df.withColumn(f"_k{i}", F.coalesce(F.col(g).cast("string"), F.lit(""))).withColumn(
            f"_n{i}", F.col(g).isNull())
        keys += [f"_k{i}", f"_n{i}"]
    ordered = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    # Range bounds come from a sample, so block ids are fixed once by writing the
    # tagged rows to the checkpoint folder; the block counts and the rows below
    # then read the same blocks.
    tagged = checkpointed(tagged)
    per_block = tagged.groupBy(*keys, "_part").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_block_rows"),
        *[F.sum(s).alias(f"_bsum_{s}") for s in sums], *[F.max(m).alias(f"_bmax_{m}") for m in maxes],
        *[F.max(F.when(F.col(f), F.col("_row"))).alias(f"_bflag_{f}") for f in flags])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    counted = per_block.withColumn("_before_rows", F.coalesce(F.sum("_block_rows").over(earlier), F.lit(0)))
    for f in flags:
        counted = counted.withColumn(
            f"_blast_{f}", F.col("_before_rows") + F.col(f"_bflag_{f}") - F.col("_first_row") + 1)
    prefixes = counted.select(
        *keys, "_part", "_first_row", "_before_rows",
        F.sum("_block_rows").over(whole).alias("_group_rows"),
        *[F.sum(f"_bsum_{s}").over(earlier).alias(f"_before_sum_{s}") for s in sums],
        *[F.max(f"_bmax_{m}").over(earlier).alias(f"_before_max_{m}") for m in maxes],
        *[F.max(f"_blast_{f}").over(earlier).alias(f"_before_last_{f}") for f in flags])
    return Blocks(tagged.join(prefixes, [*keys, "_part"]), keys)


def with_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order`` (a total order), by range blocks."""
    blocks = ordered_blocks(df, group, order)
    ranked = blocks.rows.withColumn(name, blocks.position().cast("int"))
    return ranked.drop(*[c for c in ranked.columns if c.startswith("_")])
