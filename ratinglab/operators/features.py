"""Catalogue enrichment, time features and the long (one row per tag) form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import age_bucket, rating_year, release_year, split_tags

FEATURE_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres",
                   "release_year", "rating_year", "age_bucket"]


def enrich_ratings(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach title and genres; ratings of movies missing from the catalogue stay
    with null title and genres.  The catalogue is unique per movie_id, so the
    row count is unchanged.  It is small beside the ratings and is broadcast, so
    ratings stay where they are and a much-rated movie burdens no single task."""
    catalogue = movies.select("movie_id", "title", "genres")
    return (current.join(F.broadcast(catalogue), "movie_id", "left")
            .select("user_id", "movie_id", "rating", "ts", "title", "genres"))


def add_features(enriched: DataFrame) -> DataFrame:
    """Add release_year, rating_year and age_bucket to enriched ratings."""
    return _with_time_features(enriched.withColumn("release_year", release_year("title")))


def _with_time_features(dated: DataFrame) -> DataFrame:
    others = [c for c in dated.columns if c not in FEATURE_COLUMNS]
    return (dated.withColumn("rating_year", rating_year("ts"))
            .withColumn("age_bucket", age_bucket("rating_year", "release_year"))
            .select(*FEATURE_COLUMNS, *others))


def rating_features(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Current ratings with catalogue columns and time features.

    The release year is read once per movie, not once per rating.
    """
    catalogue = movies.select("movie_id", "title", "genres", release_year("title").alias("release_year"))
    return _with_time_features(current.join(F.broadcast(catalogue), "movie_id", "left"))


def explode_tags(df: DataFrame, keep: list[str], genres: str = "genres") -> DataFrame:
    """One row per (row, tag): genres cut at every ``|`` and kept exactly.

    '' gives one row with tag '', null genres one row with a null tag, and a
    tag repeated inside one genres string one row per occurrence.
    """
    return df.select(*keep, F.explode_outer(split_tags(genres)).alias("tag"))


def explode_genres(features: DataFrame) -> DataFrame:
    """The long form the user-genre effect is fitted on."""
    return explode_tags(features, ["user_id", "movie_id", "rating", "age_bucket"])
