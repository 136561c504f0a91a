"""Report tables: activity counts, genre summaries and the title/age views
behind the report's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import truncate_title


def rating_value_counts(current: DataFrame) -> DataFrame:
    """How often each star value occurs and its share of all ratings."""
    counts = current.groupBy("rating").agg(F.count("*").alias("ratings"))
    total = counts.agg(F.sum("ratings").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("rating", "ratings", (F.col("ratings") / F.col("_total")).alias("share")))


def movie_rating_counts(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: title, ratings (one per user), mean rating, first and last ts.

    Ratings are counted before titles are joined, so a movie with a large
    share of them leaves each task as one row.
    """
    counts = current.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return counts.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", "ratings", "avg_rating", "first_ts", "last_ts")


def user_rating_counts(current: DataFrame) -> DataFrame:
    """Per user: ratings, mean rating and active period."""
    return (current.groupBy("user_id")
            .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def genre_rating_summary(tag_rows: DataFrame) -> DataFrame:
    """Per tag: tag rows, distinct raters and mean rating.

    Distinct users are counted by first reducing to (tag, user) pairs, which
    is a map-side-combined aggregate rather than a per-tag set in memory.
    """
    per_user = (tag_rows.groupBy("tag", "user_id")
                .agg(F.count("*").alias("_n"), F.sum("rating").alias("_s")))
    return (per_user.groupBy("tag")
            .agg(F.sum("_n").alias("ratings"), F.count("*").alias("users"),
                 (F.sum("_s") / F.sum("_n")).alias("avg_rating")))


def genre_vocabulary(movie_tags: DataFrame, rating_tags: DataFrame) -> DataFrame:
    """Distinct tags with the catalogue movies and the rating tag rows carrying each.

    ``movie_tags`` is (movie_id, tag) from the catalogue and ``rating_tags``
    the exploded ratings; null and '' are tags of their own.
    """
    per_movie = movie_tags.groupBy("tag").agg(F.count_distinct("movie_id").alias("movies"))
    per_rating = rating_tags.groupBy("tag").agg(F.count("*").alias("ratings")) \
        .withColumnRenamed("tag", "_rtag")
    joined = per_movie.join(per_rating, per_movie["tag"].eqNullSafe(per_rating["_rtag"]), "full")
    return joined.select(
        F.when(F.col("movies").isNotNull(), F.col("tag")).otherwise(F.col("_rtag")).alias("tag"),
        F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"))


def dataset_overview(featured: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """One row: ratings, users, movies, tags, mean rating and time span.

    Each distinct count is its own grouped aggregate, so none needs a
    per-partition hash set of all values.
    """
    base = featured.agg(F.count("*").alias("ratings"), F.avg("rating").alias("mu"),
                        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    users = featured.groupBy("user_id").agg(F.lit(1).alias("_o")).agg(F.count("*").alias("users"))
    movies = featured.groupBy("movie_id").agg(F.lit(1).alias("_o")).agg(F.count("*").alias("movies"))
    tags = tag_rows.groupBy("tag").agg(F.lit(1).alias("_o")).agg(F.count("*").alias("tags"))
    return (base.crossJoin(users).crossJoin(movies).crossJoin(tags)
            .select("ratings", "users", "movies", "tags", "mu", "min_ts", "max_ts"))


def _chosen_titles(train: DataFrame, titles: list[str] | None) -> DataFrame:
    rows = train.where(F.col("title").isNotNull())
    if titles is not None:
        rows = rows.where(F.col("title").isin(list(titles)))
    return rows


def title_mean_rating(train: DataFrame, titles: list[str] | None = None) -> DataFrame:
    """Mean rating per chosen title, lowest first; titles cut only after grouping."""
    grouped = (_chosen_titles(train, titles).groupBy("title")
               .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")))
    return (grouped.select("title", truncate_title("title").alias("title_25"), "ratings", "avg_rating")
            .orderBy("avg_rating", "title"))


def title_popularity(train: DataFrame, titles: list[str] | None = None) -> DataFrame:
    """Mean rating against number of ratings per chosen title."""
    grouped = (_chosen_titles(train, titles).groupBy("title")
               .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")))
    return grouped.orderBy("ratings", "title")


def age_profile(train: DataFrame, offset: float = 0.1) -> DataFrame:
    """Mean rating per age bucket plus the report's display offset."""
    return (train.groupBy("age_bucket")
            .agg(F.count("*").alias("ratings"),
                 (F.avg("rating") + F.lit(offset)).alias("avg_rating")))


def title_age_profile(train: DataFrame, titles: list[str] | None = None) -> DataFrame:
    """Mean rating per (age bucket, chosen title)."""
    return (_chosen_titles(train, titles).groupBy("age_bucket", "title")
            .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")))
