"""Whitening of embeddings: uncorrelated leading components of unit variance.

The vectors are rounded to a grid, and each distinct one counts once, so
copies don't weigh on the fit.  Tasks sum products of centred vectors; only
matrices of dimension by dimension leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.spectrum import leading_eigenpairs
from ratinglab.llm.tables import saved

COMPONENTS = 16
GRID = 64            # steps per unit
OFFSET = 1_000_000   # keeps grid values positive


def on_grid(vectors: DataFrame) -> DataFrame:
    """(id, x): the usable vectors in whole grid steps; none are null, nor their entries null or non-finite."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("vector", lambda c: F.floor(F.lit(float(GRID)) * c.cast("double")).cast("long") + F.lit(OFFSET).cast("long"))
    return vectors.where(F.col("vector").isNotNull() & finite).select("id", steps.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_products(mean: np.ndarray, axes: np.ndarray | None):
    """Sums of products of the centred vectors, or of their projections on ``axes``: a row for each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                y = _matrix(batch["x"]) - mean
                y = y if axes is None else y @ axes
                total = total + y.T @ y
        if not np.isscalar(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                                             names=["i", "j", "total"])
    return run


def covariance(points: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    size = len(mean) if axes is None else axes.shape[1]
    sums = points.select("x").mapInArrow(_sum_products(mean, axes), "i long, j long, total double")
    out = np.zeros((size, size))
    for i, j, total in sums.groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = total / n
    return (out + out.T) / 2


@dataclass
class Whitening:
    """A fitted transform; ``axes`` has a column for each component, scaled to unit variance."""

    n: int                   # distinct vectors it was fitted on
    sums: list[int]          # of the grid values, per dimension
    mean: np.ndarray
    axes: np.ndarray
    explained: list[float]   # share of the total variance, per component
    identity_error: float    # largest difference of the components' covariance from the identity

    def transform(self, points: DataFrame) -> DataFrame:
        """``points`` (id, x) with ``components``: their whitened coordinates."""
        mean, axes = self.mean, self.axes

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    z = (_matrix(batch["x"]) - mean) @ axes
                    ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"], batch["x"], pa.ListArray.from_arrays(ends, z.ravel())], names=["id", "x", "components"])
        return points.mapInArrow(run, "id long, x array<long>, components array<double>")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, DataFrame]:
    """The whitening learned from ``vectors`` (id, vector), and the usable ones on the grid (id, x).

    Vectors that are null or hold null or non-finite entries take no part, nor
    do vectors whose length isn't the most common one (of equally common
    lengths, the least).  Equal vectors count once.  Fewer components come out
    if the distinct vectors vary in fewer directions, none if they don't vary.
    Without usable vectors there is no whitening.
    """
    points = on_grid(vectors)
    distinct = saved(points.select("x").distinct(), "distinct-vectors")
    common = distinct.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if common is None or not common["size"]:
        return None, points.limit(0)
    same_length = F.size("x") == common["size"]
    distinct, n = distinct.where(same_length), common["n"]
    sums = [s for _, s in sorted(distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())]
    mean = np.array([s / n for s in sums])
    cov = covariance(distinct, n, mean)
    values, vectors_ = leading_eigenpairs(cov, components)
    axes = vectors_.T / np.sqrt(values)
    error = float(np.abs(covariance(distinct, n, mean, axes) - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(n, sums, mean, axes, (values / np.trace(cov)).tolist() if len(values) else [], error), points.where(same_length)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component.

    Columns: id, component (from 1, by falling variance), n (distinct vectors),
    deviation (the vector's exact squared distance from the mean, times n
    squared; null if a long can't hold it), whitened, explained and
    identity_error.  Repeated rows and ids are each transformed; for what takes
    part see :func:`fit_whitening`.
    """
    fitted, points = fit_whitening(vectors, components)
    if fitted is None:
        return points.select("id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double"))])
    n, sums = F.lit(fitted.n).cast("long"), F.array(*[F.lit(s).cast("long") for s in fitted.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(e) for e in fitted.explained]).cast("array<double>")
    # the distance has a step of its own, or each component would compute it again
    return (fitted.transform(points).select("id", "components", deviation.alias("deviation"))
            .select("id", "deviation", F.posexplode("components").alias("_at", "whitened"))
            .select("id", (F.col("_at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("_at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))
