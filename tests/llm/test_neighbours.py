"""Nearest neighbours against comparing all vectors."""

import numpy as np
import pytest

from ratinglab.llm.neighbours import balanced_parts, fit_parts, learn_parts, nearest_neighbours, parts_to_search
from ratinglab.llm.queries import nearest_vectors


def exact(rows, asked, k=5):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    unit = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    out = {}
    for q in asked:
        if q in good:
            near = np.round(unit @ unit[np.searchsorted(ids, q)], 12)
            out[q] = [(int(ids[j]), near[j]) for j in np.lexsort((ids, -near)) if ids[j] != q][:k]
    return out


def check(result, want, recall):
    got = {}
    for r in result.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r)
    assert got.keys() == {q for q, near in want.items() if near}
    hits = 0
    for q, near in got.items():
        assert [r["rank"] for r in near] == list(range(1, len(want[q]) + 1))
        assert [r["score"] for r in near] == sorted((r["score"] for r in near), reverse=True)
        hits += len({r["vec_id"] for r in near} & {i for i, _ in want[q]})
        known = dict(want[q])
        assert all(r["score"] == pytest.approx(known[r["vec_id"]], abs=1e-9) for r in near if r["vec_id"] in known)
    assert hits >= recall * sum(len(v) for v in want.values())


@pytest.mark.parametrize("name, recall", [("sf0.001", 1.0), ("sf0.1", 0.9)])
def test_embeddings(spark, data_root, name, recall):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(nearest_vectors(spark, f"{data_root}/{name}"), exact(rows, [i for i, _ in rows if i % 50 == 0]), recall)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []),
            *[(10 + i, [1.0, 1.0]) for i in range(30)], (50, [-1.0, 0.5]), (51, [3.0, 3.0])]
    df = spark.createDataFrame(rows, "id long, vector array<float>")
    result = nearest_neighbours(df, df)
    got = {}
    for r in result.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got.keys() == {0, *range(10, 40), 50, 51}
    assert got[0] == [10, 11, 12, 13, 14] and got[12] == [10, 11, 13, 14, 15] and got[51] == [10, 11, 12, 13, 14]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_parts_are_even_and_keep_neighbours_together():
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((16, 24))
    points = centre[np.arange(1600) % 16] + 0.3 * rng.standard_normal((1600, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = np.argsort(-(points @ points.T), axis=1)[:, 1:9]
    part = balanced_parts(near, 3)
    assert set(np.bincount(part)) == {200}
    assert (part[near] == part[:, None]).mean() > 0.8
    router = learn_parts(points, 3)
    rows = np.repeat(np.arange(1600), 8)
    assert parts_to_search(router, points[rows], points[near.ravel()], 8) <= 4


def test_a_third_of_the_parts_holds_the_neighbours(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal((60, 32))
    rows = [(i, (centre[i % 60] + 0.5 * rng.standard_normal(32)).tolist()) for i in range(9000)]
    table = spark.createDataFrame(rows, "id long, vector array<double>").repartition(4)
    assert fit_parts(table, 9000, 5, 300)[1] <= 32 / 3
    asked = table.where("id % 20 = 0")
    check(nearest_neighbours(table, asked, part_vectors=300), exact(rows, range(0, 9000, 20)), 0.93)
