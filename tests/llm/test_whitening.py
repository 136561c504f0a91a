"""Whitening against a dense eigendecomposition of the distinct vectors."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.llm.queries import whitened_embeddings
from ratinglab.llm.spectrum import eigenvalues_above, leading_eigenpairs, tridiagonal
from ratinglab.llm.whitening import whitened_components

SCHEMA = "id long, vector array<float>, n string, x int, size int"


def expected(rows, components):
    """{id: (n, squared distance, coordinates)}, explained shares"""
    usable = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    lengths = [len(v) for _, v in usable]
    common = min(set(lengths), key=lambda s: (-len({tuple(v) for _, v in usable if len(v) == s}), s))
    usable = [(i, v) for i, v in usable if len(v) == common]
    x = np.floor(64 * np.array([v for _, v in usable], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(common, common))
    order = [k for k in np.argsort(-values)[:components] if values[k] > 1e-9 * values.max()]
    z = (x - fit.mean(0)) @ vectors[:, order] / np.sqrt(values[order])
    apart = [sum(int(d) ** 2 for d in len(fit) * row - fit.sum(0)) for row in x]
    return [(i, len(fit), a, c) for (i, _), a, c in zip(usable, apart, z)], values[order] / values.sum()


def check(result, rows, components=16):
    want, explained = expected(rows, components)
    got = result.collect()
    assert Counter((r["id"], r["n"], r["deviation"], r["component"]) for r in got) == Counter(
        (i, n, apart, k + 1) for i, n, apart, _ in want for k in range(len(explained)))
    value = {(r["id"], r["deviation"], r["component"]): r["whitened"] for r in got}
    table = np.array([[value[i, apart, k + 1] for k in range(len(explained))] for i, _, apart, _ in want])
    truth = np.array([c for *_, c in want])
    table *= np.sign((table * truth).sum(0))  # either sign of a component is right
    assert np.allclose(table, truth, atol=1e-7)
    assert all(np.isclose(r["explained"], explained[r["component"] - 1]) and 0 <= r["identity_error"] < 1e-8 for r in got)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i % 37, rng.normal(size=5).round(2).tolist()) for i in range(40)]
    rows += [(50, rows[0][1]), (51, rows[0][1]), (51, rows[0][1]), (52, None), (53, [1.0, None, 0.0, 0.0, 0.0]),
             (54, [float("nan")] * 5), (55, [float("inf")] + [0.0] * 4), (56, []), (57, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "a", 1, 2) for i, v in rows], SCHEMA).repartition(3)
    check(whitened_components(table, 4), rows, 4)


def test_vectors_that_vary_in_few_directions(spark):
    rows = [(i, [i / 8, -i / 4, 1.0]) for i in range(9)]
    table = spark.createDataFrame([(*r, "a", 1, 2) for r in rows], SCHEMA)
    check(whitened_components(table), rows)
    same = whitened_components(table.withColumn("vector", F.array(F.lit(1.0), F.lit(2.0))))
    assert same.count() == 0 and same.columns == whitened_components(table.limit(0)).columns
    assert whitened_components(table.limit(0)).count() == 0


def test_embeddings(spark, corpus):
    rows = spark.read.parquet(os.path.join(corpus[0], "embeddings.parquet")).select("vec_id", "embedding").collect()
    check(whitened_embeddings(spark, corpus[0]).withColumnRenamed("vec_id", "id"), [tuple(r) for r in rows])


@pytest.mark.parametrize("values", [[3, 2, 1, 0.5], [2, 2, 2, 1], [1, 1 - 1e-9, 1e-3, 0], [5] * 8, list(range(60)), [0, 0]])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in (0.7, 1.5, 30.5):
        assert eigenvalues_above(*tridiagonal(matrix), shift) == sum(v > shift for v in values)
    found, vectors = leading_eigenpairs(matrix, 4)
    assert np.allclose(found, [v for v in sorted(values, reverse=True)[:4] if v > 0], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-10)
