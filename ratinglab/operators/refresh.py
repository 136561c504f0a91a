"""Movie and user effects kept current without a refit.

A movie's effect is ``(total - n * mu) / (n + lam)``, linear in the mean: a - mu * b
with a = total / (n + lam) and b = n / (n + lam).  So a user's effect follows from
the number and total of their ratings and the sums of a and b over the movies
they rated.  These sums are kept.  A new mean alone changes none of them; changed
ratings change those of their users, and, through a and b, those of everyone who
rated the same movies.  Only the ratings of these movies are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.model import DEFAULT_PENALTIES

MOVIE_SUMS = "movie_id long, n long, total double, a double, b double"
USER_SUMS = "user_id long, n long, total double, a double, b double"


def _with_slopes(movies: DataFrame, lam: float) -> DataFrame:
    size = F.col("n") + F.lit(float(lam))
    return movies.select("movie_id", "n", "total", (F.col("total") / size).alias("a"), (F.col("n") / size).alias("b"))


def first_sums(ratings: DataFrame, lam: float = DEFAULT_PENALTIES["item"]) -> tuple[DataFrame, DataFrame]:
    """Movie and user sums of all ``ratings``: user_id, movie_id, rating."""
    counts = [F.count("*").alias("n"), F.sum("rating").alias("total")]
    movies = _with_slopes(ratings.groupBy("movie_id").agg(*counts), lam)
    users = (ratings.join(movies.select("movie_id", "a", "b"), "movie_id").groupBy("user_id")
             .agg(*counts, F.sum("a").alias("a"), F.sum("b").alias("b")))
    return movies, users


def updated_sums(movies: DataFrame, users: DataFrame, ratings: DataFrame, changes: DataFrame,
                 lam: float = DEFAULT_PENALTIES["item"]) -> tuple[DataFrame, DataFrame]:
    """The sums after ``changes``, of which ``ratings`` is the outcome.

    ``changes`` has user_id, movie_id, rating and old_rating (null for an added
    rating), one row per user and movie.
    """
    added = F.col("old_rating").isNull().cast("long")
    more = F.col("rating") - F.coalesce("old_rating", F.lit(0.0))
    per_movie = changes.groupBy("movie_id").agg(F.sum(added).alias("_n"), F.sum(more).alias("_total"))
    changed = movies.withColumnsRenamed({"a": "_a", "b": "_b"}).join(per_movie, "movie_id", "right").fillna(0)
    changed = changed.select("movie_id", (F.col("n") + F.col("_n")).alias("n"), (F.col("total") + F.col("_total")).alias("total"),
                             "_a", "_b")
    now = _with_slopes(changed, lam)
    steps = now.join(changed.select("movie_id", "_a", "_b"), "movie_id").select(
        "movie_id", (F.col("a") - F.col("_a")).alias("a"), (F.col("b") - F.col("_b")).alias("b"))
    # everyone who rated a changed movie, and, for added ratings, the movie's former part
    moved = ratings.join(steps, "movie_id").select("user_id", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"), "a", "b")
    former = changes.join(movies.select("movie_id", "a", "b"), "movie_id", "left").select(
        "user_id", added.alias("n"), more.alias("total"), *[(added * F.coalesce(c, F.lit(0.0))).alias(c) for c in "ab"])
    sums = users.unionByName(moved).unionByName(former).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("n", "total", "a", "b")])
    return movies.join(per_movie, "movie_id", "left_anti").unionByName(now), sums


def effects(movies: DataFrame, users: DataFrame, lam: float = DEFAULT_PENALTIES["user"]) -> DataFrame:
    """(effect, movie_id, user_id, n, bias): the mean, every movie effect and every user effect."""
    mean = movies.agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mu"))
    none = F.lit(None).cast("long")
    mu = mean.select(F.lit("mu").alias("effect"), none.alias("movie_id"), none.alias("user_id"), F.coalesce("n", F.lit(0)).alias("n"),
                     F.col("mu").alias("bias"))
    mean = F.broadcast(mean.select("mu"))  # one row
    item = movies.crossJoin(mean).select(F.lit("item").alias("effect"), "movie_id", none.alias("user_id"), "n",
                                         (F.col("a") - F.col("mu") * F.col("b")).alias("bias"))
    rest = F.col("total") - F.col("n") * F.col("mu") - F.col("a") + F.col("mu") * F.col("b")
    user = users.crossJoin(mean).select(F.lit("user").alias("effect"), none.alias("movie_id"), "user_id", "n",
                                        (rest / (F.col("n") + F.lit(float(lam)))).alias("bias"))
    return mu.unionByName(item).unionByName(user)
