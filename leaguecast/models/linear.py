"""Ordinary least squares of final points on the linear inputs.

``fit_linear`` is a ``pyspark.ml`` pipeline: mean imputation, assembly and the
normal-equation solver, whose executors sum the normal equations and whose
driver solves the small system.

``grouped_normal_equations`` fits one model per group (a division, or every
season's earlier seasons) in a single pass. Each group's sums of products are
aggregated with the parts needed to apply mean imputation afterwards: products
of known values, sums of one value where the other is missing, and counts of
rows missing both. Means, dropped inputs and the solution of every group follow
from those sums, so a large group costs partial sums, never one task holding
its rows. Solving a group's small system is done with numpy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The per-group solvers run in Python workers; sending this module's code with
# them means executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def usable_inputs(train: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Inputs with at least one value and more than one distinct value in the training rows.

    One aggregate row comes back to the driver, whatever the data size.
    """
    aggs = []
    for c in inputs:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    row = train.agg(*aggs).first()
    return [c for c in inputs if row[f"{c}__n"] > 0 and row[f"{c}__lo"] != row[f"{c}__hi"]]


def fit_linear(train: DataFrame, inputs: Sequence[str], label: str = "final_points",
               reg_param: float = 0.0) -> PipelineModel:
    """Least squares with an intercept; NULL inputs take the training mean.

    Inputs that are all NULL or constant over the training rows are dropped:
    the imputer cannot fill an all-NULL column, and a constant column makes the
    normal equations singular.
    """
    kept = usable_inputs(train, inputs)
    filled = [f"{c}__filled" for c in kept]
    stages = []
    if kept:
        stages.append(Imputer(inputCols=kept, outputCols=filled, strategy="mean"))
    stages += [VectorAssembler(inputCols=filled, outputCol="features"),
               LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                                solver="normal", regParam=reg_param, elasticNetParam=0.0,
                                fitIntercept=True, standardization=True)]
    return Pipeline(stages=stages).fit(train.withColumn(label, F.col(label).cast("double")))


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Score ``df``; returns its columns (or ``keep``) and ``prediction``."""
    cols = list(keep) if keep is not None else df.columns
    return model.transform(df).select(*cols, "prediction")


# ---------------------------------------------------------------------------
# Grouped least squares from aggregated sums.


def _known(c: str) -> Column:
    return F.col(c).isNotNull()


def gathered(df: DataFrame, group: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """The rows in ranges of ``group``; a large group spans several ranges.

    A row of sums is far wider than a row of inputs. With many groups, rows that lie
    scattered would give a row of sums for nearly every row of inputs.
    """
    return df.repartitionByRange(*group, F.xxhash64(*inputs))


def normal_equation_sums(df: DataFrame, group: Sequence[str], inputs: Sequence[str], label: str,
                         shift: dict[str, float]) -> DataFrame:
    """Per group: the sums from which mean-imputed least squares can be solved.

    Values are shifted by ``shift`` (a rough centre per column) before summing,
    which keeps the later subtraction of means from losing precision.
    """
    x = {c: F.col(c) - F.lit(shift[c]) for c in inputs}
    y = F.col(label).cast("double") - F.lit(shift[label])
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy")]
    for i, a in enumerate(inputs):
        aggs += [F.count(a).cast("double").alias(f"cnt_{i}"), F.sum(x[a]).alias(f"s_{i}"),
                 F.min(a).alias(f"lo_{i}"), F.max(a).alias(f"hi_{i}"),
                 F.sum(x[a] * x[a]).alias(f"kk_{i}_{i}"),
                 F.sum(x[a] * y).alias(f"ky_{i}"),
                 F.sum(F.when(~_known(a), y)).alias(f"my_{i}")]
        for j in range(i + 1, len(inputs)):
            b = inputs[j]
            aggs += [F.sum(x[a] * x[b]).alias(f"kk_{i}_{j}"),
                     F.sum(F.when(~_known(b), x[a])).alias(f"km_{i}_{j}"),
                     F.sum(F.when(~_known(a), x[b])).alias(f"km_{j}_{i}"),
                     F.count_if(~_known(a) & ~_known(b)).cast("double").alias(f"mm_{i}_{j}")]
    return df.groupBy(*group).agg(*aggs)


SUM_PREFIXES = ("n", "sy", "cnt_", "s_", "kk_", "ky_", "my_", "km_", "mm_")


def solve_sums(r: pd.Series, p: int, min_rows: int, left_out: int | None = None
               ) -> tuple[float | None, list[float], list[float]]:
    """(intercept, coefficients, fill values) in shifted units from one group's sums.

    Returns a NULL intercept when the group has fewer than ``min_rows`` rows.
    Dropped inputs, and the one numbered ``left_out``, get coefficient 0; rank-deficient systems take the
    minimum-norm solution, whose fitted values are the unique least-squares fit.
    """
    def v(name: str) -> float:
        val = r.get(name)
        return 0.0 if val is None or (isinstance(val, float) and np.isnan(val)) else float(val)

    n = v("n")
    fills = [v(f"s_{i}") / v(f"cnt_{i}") if v(f"cnt_{i}") > 0 else 0.0 for i in range(p)]
    if n < max(min_rows, 1):
        return None, [0.0] * p, fills
    keep = [i for i in range(p) if i != left_out and v(f"cnt_{i}") > 0 and r[f"lo_{i}"] != r[f"hi_{i}"]]
    m = np.array(fills)
    ybar = v("sy") / n
    coef = np.zeros(p)
    if keep:
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        for i in keep:
            missing = n - v(f"cnt_{i}")
            xtx[i, i] = v(f"kk_{i}_{i}") + m[i] * m[i] * missing
            xty[i] = v(f"ky_{i}") + m[i] * v(f"my_{i}")
            for j in keep:
                if j <= i:
                    continue
                cross = (v(f"kk_{i}_{j}") + m[j] * v(f"km_{i}_{j}") + m[i] * v(f"km_{j}_{i}")
                         + m[i] * m[j] * v(f"mm_{i}_{j}"))
                xtx[i, j] = xtx[j, i] = cross
        k = np.array(keep)
        cov = xtx[np.ix_(k, k)] - n * np.outer(m[k], m[k])
        rhs = xty[k] - n * m[k] * ybar
        scale = np.sqrt(np.clip(np.diag(cov), 1e-300, None))
        scaled = cov / np.outer(scale, scale)
        sol, *_ = np.linalg.lstsq(scaled, rhs / scale, rcond=None)
        coef[k] = sol / scale
    intercept = ybar - float(coef @ m)
    return intercept, coef.tolist(), fills


def coefficient_schema(group: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(list(group) + [
        T.StructField("training_rows", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("fills", T.ArrayType(T.DoubleType())),
        T.StructField("label_mean", T.DoubleType()),
    ])


def solve_groups(sums: DataFrame, group: Sequence[str], p: int, min_rows: int = 1) -> DataFrame:
    """One row of coefficients per group, solved where each group's sums are."""
    group_fields = [sums.schema[g] for g in group]
    schema = coefficient_schema(group_fields)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                intercept, coef, fills = solve_sums(r, p, min_rows)
                n = float(r["n"]) if r["n"] is not None else 0.0
                mean = float(r["sy"]) / n if n > 0 else None
                out.append([r[g] for g in group] + [int(n), intercept, coef, fills, mean])
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return sums.mapInPandas(solve, schema)


def score_grouped(df: DataFrame, coefficients: DataFrame, on: Sequence[str], inputs: Sequence[str],
                  shift: dict[str, float], label: str = "final_points") -> DataFrame:
    """Add ``prediction`` (original units) from the coefficients of each row's group."""
    joined = df.join(coefficients, list(on), "left")
    terms = [F.col("coefficients")[i] * (F.coalesce(F.col(c), F.lit(shift[c]) + F.col("fills")[i]) - F.lit(shift[c]))
             for i, c in enumerate(inputs)]
    total = F.col("intercept")
    for t in terms:
        total = total + t
    return joined.withColumn("prediction", total + F.lit(shift[label]))


def centres(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Mean of each column over the training rows (0 when all NULL): one row to the driver."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in cols}


def _is_additive(name: str) -> bool:
    return name in ("n", "sy") or name.startswith(("cnt_", "s_", "kk_", "ky_", "my_", "km_", "mm_"))


def solve_walk_forward(sums: DataFrame, p: int, min_rows: int = 1, left_out: Sequence[int | None] | None = None,
                       within: Sequence[str] = ()) -> DataFrame:
    """Coefficients per season from the sums of all seasons starting strictly earlier.

    With ``left_out``, each season has a row for every entry of it, named in a column
    of that name: the model without the input of that number, or with all inputs
    (None). All of them follow from the same sums, so the rows are read once however
    many models there are. Groups named by ``within`` each have a history of their own.

    ``sums`` has one row per season (columns ``season``, ``start_year`` and the
    sums). The season span of a league history is fixed, so all of its rows fit
    in one small pandas frame; cumulative sums over them give every season's
    training set without touching the rows again.
    """
    tag = [T.StructField("left_out", T.IntegerType())] if left_out is not None else []
    schema = coefficient_schema([*[sums.schema[g] for g in within], sums.schema["season"], *tag])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("start_year")
        additive = [c for c in pdf.columns if _is_additive(c)]
        lows = [c for c in pdf.columns if c.startswith("lo_")]
        highs = [c for c in pdf.columns if c.startswith("hi_")]
        out = []
        for _, row in pdf.iterrows():
            before = pdf[pdf["start_year"] < row["start_year"]]
            if before.empty or before["n"].sum() <= 0:
                continue
            stats = pd.concat([before[additive].sum(skipna=True), before[lows].min(skipna=True),
                               before[highs].max(skipna=True)])
            n = float(stats["n"])
            for without in left_out or (None,):
                intercept, coef, fills = solve_sums(stats, p, min_rows, without)
                out.append([*[row[g] for g in within], row["season"], *[without] * len(tag), int(n), intercept, coef, fills, float(stats["sy"]) / n])
        # Without this type, None would turn the numbers of inputs into floats.
        return pd.DataFrame(out, columns=schema.fieldNames()).astype({f.name: "Int32" for f in tag})

    return sums.withColumn("_history", F.lit(0)).groupBy("_history", *within).applyInPandas(solve, schema)
