"""Whitening against numpy on small vectors with copies, odd entries and a large common offset."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguecast.llm.whitening import integer_vector, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, digest string, lot int"


def made_up_vectors(size=6, seed=4):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(40, size)) @ rng.normal(size=(size, size))
    return [*base, *[base[0]] * 30, base[1]]


@pytest.fixture(scope="module")
def table(spark):
    good = [(i, [float(c) for c in v], 1, "x", 2) for i, v in enumerate(made_up_vectors())]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5, [2.0 ** 41] * 6]
    rows = [*good, (3, good[3][1], 1, "x", 2), *[(100 + i, v, 1, "x", 2) for i, v in enumerate(odd)]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("x", integer_vector("embedding"))


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_numpy(table, weigh_copies):
    found = whiten(table, components=4, weigh_copies=weigh_copies).collect()
    source = [np.floor(np.float32(v).astype(float) * 64).astype(np.int64) + 1_000_000 for v in made_up_vectors()]
    source = dict(enumerate(source))
    every = np.array([*source.values(), source[3]])
    fit = every if weigh_copies else np.unique(every, axis=0)
    assert sorted(r["vec_id"] for r in found) == sorted([*source, 3])
    variance, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    for r in found:
        x = source[r["vec_id"]]
        assert r["n"] == len(fit) and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(axis=0)))
        expected = (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(variance[:4])
        assert np.abs(r["whitened"]) == pytest.approx(np.abs(expected), abs=1e-7)
        assert r["explained"] == pytest.approx(variance[:4] / variance.sum())


def test_equal_vectors_have_no_components(spark):
    rows = spark.createDataFrame([(i, [5, 6]) for i in range(3)], "vec_id long, x array<long>")
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whiten(rows).collect()] == [(3, 0, [None, None])] * 3
    assert whiten(rows.where("vec_id > 5")).count() == 0
    assert whiten(rows.withColumn("x", F.lit(None).cast("array<long>"))).count() == 0
