"""Readers for the catalogue's own ``::``-separated text format.

``ratings.dat`` lines look like ``user::movie::rating::ts`` and ``movies.dat``
lines like ``movie::title::genres``.  Titles may themselves contain ``::``-free
punctuation, and a movie line is cut at its first two separators only, so any
surplus stays in the genres field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.parsing import parse_movie_line_columns, parse_rating_line_columns


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of a file or folder, one row per line (column ``line``)."""
    return spark.read.schema("line string").text(path)


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse a ``::`` ratings file into (user_id, movie_id, rating, ts).

    Lines that do not parse are dropped here;
    :func:`ratinglab.plans.feed_jobs.load_rating_files` keeps them with the reason.
    """
    parsed = read_lines(spark, path).select(*parse_rating_line_columns(F.col("line")))
    return (parsed.where(F.col("error").isNull())
            .select("user_id", "movie_id", "rating", "ts"))


def read_movies_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse a ``::`` movies file into (movie_id, title, genres)."""
    parsed = read_lines(spark, path).select(*parse_movie_line_columns(F.col("line")))
    return parsed.where(F.col("error").isNull()).select("movie_id", "title", "genres")
