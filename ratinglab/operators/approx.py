"""Approximate aggregates for strata, audience size and popularity at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = [i / 10 for i in range(11)]


def approx_rating_quantiles(current: DataFrame, probs: list[float] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """Rating quantiles from a mergeable sketch: rank error at most n / accuracy."""
    probs = probs or DECILES
    q = current.agg(F.percentile_approx("rating", probs, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), "value")


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (relative sd ``rsd``)."""
    return (ratings.groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("raters")))


def top_movies_by_count(current: DataFrame, k: int = 100) -> DataFrame:
    """The k most-rated movies.

    Counting per movie is a map-side-combined aggregate whose output has one
    row per movie, and the top k is taken per task before the final merge, so
    the counts are exact at no extra cost over a sketch.
    """
    counts = current.groupBy("movie_id").agg(F.count("*").cast("double").alias("ratings"))
    return counts.orderBy(F.desc("ratings"), "movie_id").limit(k)
