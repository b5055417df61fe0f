"""Whitening integer vectors: principal components of equal variance, whatever the vectors' spread.

Equal vectors are grouped first, so each different vector is centred, multiplied
and whitened once and weighs as much as it has copies (or one). Sums are exact
integers; products are taken of centred values, so a large common offset costs no
precision. Tasks hold one matrix each, and matrices are added up in a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.tree_sum import SCHEMA, tree_sum, vector_rows
from leaguecast.operators.ordered import checkpointed

#: Copies of one vector are joined back to it in up to this many lots.
LOTS = 1024
#: Bytes of a matrix that are added up at once; larger matrices are cut by rows.
PART_BYTES = 1 << 22


def integer_vector(vector: Column | str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Every entry c as floor(scale * c) + offset; NULL for a vector that is NULL or has a NULL, non-finite or huge entry.

    Huge means an absolute value of 2**40 or more, whose sums could leave 64 bits.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float(1 << 40), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _lists(values: np.ndarray) -> pa.Array:
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.ascontiguousarray(values).ravel()))


def _total(vectors: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int], dtype: str) -> np.ndarray:
    """The sum over all batches of a matrix per batch: one matrix a task, then a tree."""
    rows = max(1, PART_BYTES // (shape[1] * 8))

    def leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += sums(batch)
        for part, first in enumerate(range(0, shape[0], rows)):
            yield vector_rows([part], TaskContext.get().partitionId(), [total[first:first + rows]])

    found = tree_sum(vectors.mapInArrow(leaf, SCHEMA), dtype).orderBy("part").select("vector").toArrow()
    return np.frombuffer(b"".join(found["vector"].to_pylist()), dtype).reshape(shape)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 32,
           weigh_copies: bool = True) -> DataFrame:
    """One row per vector: ``vec_id, n, deviation, whitened, explained, identity_error``.

    ``vector_col`` holds integers (array of long). ``whitened[i]`` is the centred
    vector's projection on component i of the covariance, divided by the component's
    standard deviation; components run by falling variance, ``explained`` has each
    one's share of all variance. Covariances weigh every different vector by its
    number of copies, or by one without ``weigh_copies``; ``n`` is the sum of weights.
    ``deviation`` adds up (n * entry - sum of that entry)**2 exactly, NULL where it
    needs more than 64 bits. ``identity_error`` is how far the covariance of all
    whitened vectors is from the identity at most.

    Vectors that are NULL, empty or of another length than most (of equally many, the
    longest) are left out, as none of them can be whitened with the rest. Components
    without variance, as of equal vectors, have NULL in ``whitened``. Rows repeated
    with their identifier each count and each give a row; other columns are ignored.
    """
    row = F.monotonically_increasing_id()
    rows = checkpointed(vectors.where(F.size(vector_col) > 0).select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("x"),
        F.unhex(F.sha2(F.to_json(F.col(vector_col)).cast("binary"), 256)).alias("digest"), F.pmod(row, F.lit(LOTS)).alias("lot")))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    output = "array<double>"
    if lengths is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"), *[
            F.array().cast(output).alias(c) for c in ("whitened", "explained")], F.lit(0.0).alias("identity_error"))
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    # Lots of one vector's copies meet in one row, so a vector that a large share of rows hold is a row per lot at most.
    by_lot = rows.groupBy("digest", "lot").agg(F.first("x").alias("x"), F.count(F.lit(1)).alias("copies"))
    distinct = checkpointed(by_lot.groupBy("digest").agg(
        F.first("x").alias("x"), F.sum("copies").alias("copies"), F.collect_list("lot").alias("lots")).select(
        "digest", "lots", "x", (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")))

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch.column(1).to_numpy()
        return np.append(weight @ _matrix(batch.column(0), size), weight.sum())[None, :]

    weighted = distinct.select("x", "weight")
    *total, n = _total(weighted, sums, (1, size + 1), "int64")[0].tolist()
    total = np.array(total, np.int64)

    def centred(column: pa.Array) -> np.ndarray:
        """n times each vector, minus the sums: exact integers."""
        return n * _matrix(column, size) - total

    def products(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return (values * weight[:, None]).T @ values

    covariance = _total(weighted, lambda b: products(centred(b.column(0)) / n, b.column(1).to_numpy()), (size, size), "float64") / n
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    spread = float(np.trace(covariance))
    varied = variance > spread * size * np.finfo(float).eps
    shares = [float(v) / spread if spread > 0 else None for v in variance]
    scaled = axes[:, varied] / np.sqrt(variance[varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = centred(batch.column(3))
            squares = (exact.astype(float) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in range(3)], pa.array((exact ** 2).sum(axis=1), mask=squares >= 2.0 ** 63),
                 _lists((exact / n) @ scaled)], ["digest", "lots", "weight", "deviation", "values"])

    kept = int(varied.sum())
    found = checkpointed(distinct.select("digest", "lots", "weight", "x").mapInArrow(
        project, "digest binary, lots array<long>, weight long, deviation long, values array<double>"))
    error = 0.0
    if kept:
        around = _total(found.select("values", "weight"), lambda b: products(_matrix(b.column(0), kept), b.column(1).to_numpy()),
                        (kept, kept), "float64") / n
        error = float(np.abs(around - np.eye(kept)).max())
    missing = F.array(*[F.lit(None).cast("double")] * (len(variance) - kept)).cast(output)
    by_lot = found.select("digest", F.explode("lots").alias("lot"), "deviation", F.concat("values", missing).alias("whitened"))
    return rows.select("vec_id", "digest", "lot").join(by_lot, ["digest", "lot"]).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(s).cast("double") for s in shares]).alias("explained"), F.lit(error).alias("identity_error"))
