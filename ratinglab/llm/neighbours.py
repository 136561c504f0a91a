"""Approximate nearest neighbours by cosine over learned partitions.

A bounded sample of vectors is joined to its nearest neighbours, and that
graph is cut into equal parts with few links between them.  A small
classifier learns the part of a vector's neighbours from the vector.  Every
vector is then indexed in its most probable part, and a query is compared
exactly, in double precision, with all vectors of its several most probable
parts.  How many parts is set on some hundred vectors that the classifier has
not seen: their true neighbours are found by comparing them with the whole
table, and the parts searched must hold the wanted share of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratinglab.llm.tables import saved

SAMPLE_VECTORS = 8192       # at most so many vectors fit the partitions
PART_VECTORS = 2000         # distinct vectors per part aimed at
MAX_PARTS = 256
GRAPH_NEIGHBOURS = 10
HELD_OUT = 400              # vectors whose true neighbours set how many parts are searched
COVERAGE = 0.96             # share of these neighbours that the parts must hold
BLOCK_VECTORS = 20_000      # of a part's vectors, compared by one task at a time
BLOCK_QUERIES = 20_000


def _nearest(queries: np.ndarray, points: np.ndarray, k: int, own: int = -1) -> np.ndarray:
    """Positions of each query's k nearest points; queries are points[own:...] and leave themselves out."""
    found = []
    for start in range(0, len(queries), 128):
        near = queries[start:start + 128] @ points.T
        if own >= 0:
            near[np.arange(len(near)), own + start + np.arange(len(near))] = -np.inf
        # a copy, as a slice would keep the order of all points
        found.append(np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, :k].copy())
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """Cut the neighbour graph into 2**levels parts of equal size, by halving.

    Each halving spreads random values over the links until neighbours hold
    like values (a power iteration), cuts at the median, and then swaps pairs
    of vertices across the cut while that saves links.
    """
    n, rng = len(graph), np.random.default_rng(seed)
    a = np.concatenate([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()])
    b = np.concatenate([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])
    part = np.zeros(n, np.int64)
    for _ in range(levels):
        inner = part[a] == part[b]
        x, y = a[inner], b[inner]
        degree = np.bincount(x, minlength=n) + 1.0
        size = np.maximum(np.bincount(part), 1)
        value = rng.standard_normal(n)
        for _ in range(60):
            value = (value + np.bincount(x, value[y], n)) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / size)[part] + 1e-12
        order = np.lexsort((value, part))
        rank = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        side = np.zeros(n, np.int64)
        side[order] = rank >= (size[part[order]] + 1) // 2
        for _ in range(8):
            across = np.bincount(x, (side[x] != side[y]) * 2.0 - 1, n)  # links saved by a move
            swaps = []
            for p in range(len(size)):
                left, right = (np.flatnonzero((part == p) & (side == s)) for s in (0, 1))
                left, right = left[np.argsort(-across[left])], right[np.argsort(-across[right])]
                m = min(len(left), len(right)) // 4 + 1
                gain = across[left[:m]][:min(m, len(right))] + across[right[:m]][:min(m, len(left))]
                m = int((gain > 2).sum())
                swaps += [left[:m], right[:m]]
            swaps = np.concatenate(swaps)
            if not len(swaps):
                break
            trial = side.copy()
            trial[swaps] ^= 1
            if (trial[x] != trial[y]).sum() >= (side[x] != side[y]).sum():
                break
            side = trial
        part = 2 * part + side
    return part


class Router:
    """A classifier with one hidden layer: the probable parts of a unit vector."""

    def __init__(self, points: np.ndarray, wanted: np.ndarray, hidden: int = 128, rounds: int = 40, seed: int = 0):
        rng = np.random.default_rng(seed)
        sizes = (points.shape[1], hidden, wanted.shape[1])
        self.layers = [w for i, o in zip(sizes, sizes[1:])
                       for w in (rng.standard_normal((i, o)) * np.sqrt(2 / i), np.zeros(o))]
        mean, square, step = [0 * w for w in self.layers], [0 * w for w in self.layers], 0
        for r in range(rounds):
            for rows in np.array_split(rng.permutation(len(points)), max(1, len(points) // 256)):
                x, step = points[rows] * np.sqrt(sizes[0]), step + 1
                h = np.maximum(x @ self.layers[0] + self.layers[1], 0)
                error = (self._share(h) - wanted[rows]) / len(rows)
                back = (error @ self.layers[2].T) * (h > 0)
                for i, g in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                    mean[i] = 0.9 * mean[i] + 0.1 * g
                    square[i] = 0.99 * square[i] + 0.01 * g * g
                    rate = 0.003 * (1 - r / rounds)
                    self.layers[i] -= rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)

    def _share(self, h: np.ndarray) -> np.ndarray:
        z = h @ self.layers[2] + self.layers[3]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def parts(self, points: np.ndarray, n: int) -> np.ndarray:
        """The n most probable parts of each vector, best first."""
        h = np.maximum(points * np.sqrt(points.shape[1]) @ self.layers[0] + self.layers[1], 0)
        z = h @ self.layers[2] + self.layers[3]
        return np.argsort(-z, axis=1, kind="stable")[:, :n] if n > 1 else z.argmax(1)[:, None]


def learn_parts(sample: np.ndarray, levels: int) -> Router:
    """The classifier of 2**levels parts, from unit vectors."""
    graph = _nearest(sample, sample, min(GRAPH_NEIGHBOURS, len(sample) - 1), 0)
    part = balanced_parts(graph, levels)
    wanted = np.zeros((len(sample), 2 ** levels))
    np.add.at(wanted, (np.repeat(np.arange(len(sample)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
    return Router(sample, wanted)


def parts_to_search(router: Router, queries: np.ndarray, nearest: np.ndarray, parts: int) -> int:
    """How many probable parts hold the wanted share of ``nearest``, of which each goes with a row of ``queries``."""
    if not len(queries):
        return parts
    turns = np.argsort(router.parts(queries, parts), axis=1)  # at which turn each part is searched
    turn = np.sort(turns[np.arange(len(queries)), router.parts(nearest, 1)[:, 0]])
    return int(turn[int(np.ceil(COVERAGE * len(turn))) - 1]) + 1


def _nearest_of_task(ids: np.ndarray, queries: np.ndarray, k: int):
    """The k nearest of a task's vectors for each of a few queries, which leave themselves out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, near = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k, queries.shape[1]))
        for batch in batches:
            if not len(batch):
                continue
            points = _unit(batch["vector"])
            found = queries @ points.T
            found[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            best = np.argpartition(-found, k - 1, axis=1)[:, :k] if k < len(points) else np.tile(np.arange(len(points)), (len(ids), 1))
            score = np.concatenate((score, np.take_along_axis(found, best, 1)), 1)
            near = np.concatenate((near, points[best]), 1)
            order = np.argsort(-score, axis=1)[:, :k]
            score, near = np.take_along_axis(score, order, 1), np.take_along_axis(near, order[..., None], 1)
        row, place = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(score[row, place]), pa.array(list(near[row, place]), pa.list_(pa.float64()))],
                                         names=["query", "score", "vector"])
    return run


def fit_parts(alike: DataFrame, count: int, k: int, part_vectors: int = PART_VECTORS) -> tuple[Router, int]:
    """The classifier and the number of parts to search, for ``count`` > 1 different vectors (id, vector)."""
    levels = int(np.clip(np.ceil(np.log2(count / part_vectors)), 1, np.log2(MAX_PARTS)))
    few = alike.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("id", "vector").toArrow().combine_chunks()
    sample, ids = _unit(few["vector"].combine_chunks()), few["id"].to_numpy()
    held = min(HELD_OUT, len(sample) // 4)
    router = learn_parts(sample[held:], levels)
    nearest = alike.select("id", "vector").mapInArrow(_nearest_of_task(ids[:held], sample[:held], k),
                                                      "query long, score double, vector array<double>")
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    true = nearest.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).select("query", "vector").collect()
    queries, vectors = sample[[r["query"] for r in true]], np.array([r["vector"] for r in true])
    return router, parts_to_search(router, queries, vectors, 2 ** levels)


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors in double precision, scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def _route(router: Router | None, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = router.parts(_unit(batch["vector"]), n) if router else np.zeros((len(batch), 1), np.int64)
            rows = np.repeat(np.arange(len(batch)), parts.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.ravel().astype(np.int32)), *(batch[c].take(pa.array(rows)) for c in ("id", "vector"))],
                names=["part", "id", "vector"])
    return run


def _search(k: int):
    """The k nearest of a block of vectors for each of a block of queries."""
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        found = {"query": [], "id": [], "score": []}
        if queries.num_rows and points.num_rows:
            q, p = (_unit(t["vector"].combine_chunks()) for t in (queries, points))
            query_id, point_id = (t["id"].to_numpy() for t in (queries, points))
            for start in range(0, len(q), 256):
                near = q[start:start + 256] @ p.T
                best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k < len(p) else np.tile(np.arange(len(p)), (len(near), 1))
                found["query"].append(np.repeat(query_id[start:start + 256], best.shape[1]))
                found["id"].append(point_id[best].ravel())
                found["score"].append(np.take_along_axis(near, best, 1).ravel())
        return pa.table({c: pa.array(np.concatenate(v) if v else [], t)
                         for (c, v), t in zip(found.items(), (pa.int64(), pa.int64(), pa.float64()))})
    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, vector as doubles) without null or zero vectors and those with null or non-finite components.

    Vectors must share one length; those of another than the commonest are left out.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    fit = (vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
           .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", number)
                  & F.exists("vector", lambda x: x != 0)))
    common = fit.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fit.where(F.size("vector") == (common["n"] if common else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, part_vectors: int = PART_VECTORS) -> DataFrame:
    """Each query's k nearest vectors by cosine, itself left out: query_id, rank from 1, vec_id, score.

    ``vectors`` and ``queries`` have (id, vector); queries are rows of
    ``vectors``.  Ties go to the smaller id.  Equal vectors are compared once,
    and of each only the k + 1 smallest ids can matter.  Repeated rows of an id
    count as vectors of their own.  An empty table gives no rows.
    """
    usable = saved(usable_vectors(vectors), "vectors")
    asked = usable_vectors(queries)
    by_id = Window.partitionBy("vector").orderBy("id")
    alike = saved(usable.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
                  .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                  .withColumn("id", F.col("ids")[0]), "distinct-vectors")
    count = alike.count()
    # one vector has no neighbours to learn from
    router, searched = fit_parts(alike, count, k, part_vectors) if count > 1 else (None, 1)

    columns = "part int, id long, vector array<double>"
    index = saved(alike.select("id", "vector").mapInArrow(_route(router, 1), columns), "vector-parts")
    wanted = asked.join(alike.select("vector", F.col("id").alias("first_id")), "vector").select("id", "first_id")
    distinct_queries = alike.join(wanted.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    routed = saved(distinct_queries.select("id", "vector").mapInArrow(_route(router, searched), columns), "routed-queries")
    # Parts with many vectors are compared in blocks, those asked by many queries in turns; both tables have a row per part.
    blocks = index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    turns = routed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("turns"))
    sizes = F.broadcast(blocks.join(turns, "part"))
    points = (index.join(sizes, "part").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))))
    routed = (routed.join(sizes, "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("turn", F.pmod(F.xxhash64("id"), F.col("turns")).cast("int")))
    keys = ["part", "block", "turn"]
    near = (routed.select(*keys, "id", "vector").groupBy(*keys).cogroup(points.select(*keys, "id", "vector").groupBy(*keys))
            .applyInArrow(_search(k + 1), "query long, id long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    each = (near.join(alike.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    each = (each.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near")))
    found = wanted.join(each.withColumnRenamed("query", "first_id"), "first_id")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return found.select(F.col("id").alias("query_id"), F.posexplode(others).alias("n", "one")).select(
        "query_id", (F.col("n") + 1).cast("int").alias("rank"), "one.vec_id", "one.score")
