"""Counts of integer keys behind a minimal perfect hash, built in blocks by Spark tasks.

A block's hash is a chain of bit arrays: on each level a key marks one bit, keys
that meet on a bit move on to the next level, and a key's slot is the number of
marked bits before its own. That costs about three bits a key. The keys
themselves lie in a vector in order of their slots, so a key that was never
counted is told from one that was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.byte_text import mixed
from leaguecast.llm.tree_sum import SCHEMA, tree_sum, vector_rows
from leaguecast.operators.ordered import checkpointed

#: Keys in a block, about; a block is hashed and counted in one piece.
BLOCK_KEYS = 1 << 16
#: Blocks that a task holds at once: 4 million keys, 66 MB with their counts.
BLOCKS_AT_ONCE = 64
_LEVEL_STEP = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit, of ``bits`` on this level, that each key marks."""
    shifted = keys.astype(np.uint64) + np.uint64((level + 1) * _LEVEL_STEP % (1 << 64))
    return (mixed(shifted) % np.asarray(bits, np.uint64)).astype(np.int64)


def build_levels(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The number of 64-bit words on every level, and all levels' bits, for distinct keys."""
    words, levels = [], [np.zeros(0, np.uint64)]
    while len(keys):
        words.append(len(keys) * 3 // 128 + 1)
        place = _place(keys, len(words) - 1, words[-1] * 64)
        alone = np.bincount(place, minlength=words[-1] * 64) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[place]]
    return words, np.concatenate(levels)


class PerfectHash:
    """The hashes of consecutive blocks as one: every key of theirs has a slot of its own, without gaps."""

    def __init__(self, words: list[list[int]], bits: np.ndarray) -> None:
        levels = max(map(len, words), default=0)
        table = np.array([w + [0] * (levels - len(w)) for w in words], np.int64).reshape(len(words), levels)
        self._words = table.T
        self._first = (np.cumsum(table.ravel()) - table.ravel()).reshape(table.shape).T
        self._bits = bits
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    def slots(self, keys: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The slot of each key of ``block``; for other keys any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        at = np.arange(len(keys))
        for level, words in enumerate(self._words):
            at = at[words[block[at]] > 0]
            bit = _place(keys[at], level, words[block[at]] * 64)
            word = self._first[level][block[at]] + (bit >> 6)
            own = np.uint64(1) << (bit & 63).astype(np.uint64)
            marked = (self._bits[word] & own) != 0
            out[at[marked]] = (self._before[word] + np.bitwise_count(self._bits[word] & (own - np.uint64(1))))[marked]
            at = at[~marked]
        return out


class PairCounts:
    """Keys of consecutive blocks with their counts, by slot."""

    def __init__(self, blocks: pa.Table, n_blocks: int) -> None:
        blocks = blocks.sort_by("block")
        column = lambda name: np.frombuffer(b"".join(blocks[name].to_pylist()), np.int64)
        self.n_blocks, self.first_block, self.held = n_blocks, blocks["block"][0].as_py(), len(blocks)
        self._hash = PerfectHash(blocks["words"].to_pylist(), column("bits").view(np.uint64))
        self.keys = column("keys")
        self.counts = column("counts") if "counts" in blocks.column_names else None
        #: First slot of every block, and the number of slots.
        self.starts = np.cumsum([0, *[len(k) // 8 for k in blocks["keys"].to_pylist()]])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where these blocks do not hold it."""
        block = keys % self.n_blocks - self.first_block
        mine = np.flatnonzero((block >= 0) & (block < self.held))
        slots = self._hash.slots(keys[mine], block[mine])
        slots[(slots < 0) | (self.keys[slots] != keys[mine])] = -1
        out = np.full(len(keys), -1, np.int64)
        out[mine] = slots
        return out


def _build_block(table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy()
    words, bits = build_levels(keys)
    ordered = np.empty_like(keys)
    ordered[PerfectHash([words], bits).slots(keys, np.zeros(len(keys), np.int64))] = keys
    return pa.table({"block": table["block"].slice(0, 1), "words": pa.array([words], pa.list_(pa.int32())),
                     "bits": pa.array([bits.tobytes()]), "keys": pa.array([ordered.tobytes()])})


def count_keys(partial: DataFrame, block_keys: int = BLOCK_KEYS, blocks_at_once: int = BLOCKS_AT_ONCE) -> tuple[DataFrame, int]:
    """Total ``n`` of every ``key`` (both long, keys from 0) as blocks, and their number.

    Rows: ``block, words, bits, keys, counts``, as ``PairCounts`` reads them. A key
    may have many rows. Tasks add rows to dense vectors indexed by the keys' hash,
    as many vectors as there are rows per key, so that vectors take no more room
    than the rows; vectors are then added up in a tree. No rows give no blocks.
    """
    spark = partial.sparkSession
    partial = checkpointed(partial)
    keys = checkpointed(partial.select("key").distinct())
    n_keys, n_rows = keys.count(), partial.count()
    n_blocks = -(-n_keys // block_keys)
    if not n_blocks:
        return spark.createDataFrame([], "block long, words array<int>, bits binary, keys binary, counts binary"), 0
    blocks = checkpointed(keys.withColumn("block", F.col("key") % n_blocks).groupBy("block").applyInArrow(
        _build_block, "block long, words array<int>, bits binary, keys binary"))
    counted = None
    for first in range(0, n_blocks, blocks_at_once):
        some = F.col("block").between(first, first + blocks_at_once - 1)
        held = blocks.where(some).toArrow()
        if not held.num_rows:
            continue
        index = spark.sparkContext.broadcast(PairCounts(held, n_blocks))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext
            total = np.zeros(len(index.value.keys), np.int64)
            for batch in batches:
                slots = index.value.slots(batch.column(0).to_numpy())
                np.add.at(total, slots[slots >= 0], batch.column(1).to_numpy()[slots >= 0])
            if total.any():
                starts = index.value.starts
                yield vector_rows([index.value.first_block + i for i in range(index.value.held)], TaskContext.get().partitionId(),
                                  [total[a:b] for a, b in zip(starts, starts[1:])])

        leaves = partial.select("key", "n").coalesce(max(1, n_rows // n_keys)).mapInArrow(add, SCHEMA)
        summed = tree_sum(leaves, "int64").select(F.col("part").alias("block"), F.col("vector").alias("counts"))
        part = blocks.where(some).join(summed, "block")
        counted = part if counted is None else counted.union(part)
    return checkpointed(counted), n_blocks
