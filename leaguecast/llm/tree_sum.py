"""Sums of dense vectors that many tasks hold, added up in rounds so that no task reads them all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import checkpointed

FAN_IN = 16
SCHEMA = "part long, node long, vector binary"


def vector_rows(parts: list[int], node: int, vectors: list[np.ndarray]) -> pa.RecordBatch:
    """Rows in ``SCHEMA``: one vector for each part, held by tree node ``node``."""
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int64()), pa.array([node] * len(parts), pa.int64()),
         pa.array([v.tobytes() for v in vectors], pa.binary())], ["part", "node", "vector"])


def tree_sum(leaves: DataFrame, dtype: str, fan_in: int = FAN_IN) -> DataFrame:
    """One row ``part, node, vector`` per part: the sum of all nodes' vectors of that part.

    ``leaves`` has columns ``SCHEMA``; a part's vectors have one length and numpy
    type ``dtype``. A round adds up to ``fan_in`` neighbouring nodes, so a task holds
    a few vectors at most, however many leaves there are. No leaves, no rows.
    """
    leaves = checkpointed(leaves)
    nodes = leaves.agg((F.max("node") + 1).alias("n")).first()["n"] or 0

    def add(table: pa.Table) -> pa.Table:
        vectors = [np.frombuffer(v.as_buffer(), dtype) for v in table["vector"]]
        total = vectors[0].copy()
        for v in vectors[1:]:
            total += v
        parent = table["node"][0].as_py() // fan_in
        return pa.Table.from_batches([vector_rows([table["part"][0].as_py()], parent, [total])])

    once = nodes > 0
    while nodes > 1 or once:
        leaves = leaves.groupBy("part", F.floor(F.col("node") / fan_in)).applyInArrow(add, SCHEMA)
        nodes, once = -(-nodes // fan_in), False
    return leaves
