"""Report and exploration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import approx, reports, smoothing
from ratinglab.operators.features import explode_tags
from ratinglab.plans.inputs import cleaned_ratings, featured_ratings, save_split
from ratinglab.sources.storage import job_dir, save_table
from ratinglab.sources.tables import read_movies, read_ratings


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each star value is given in the cleaned history."""
    return reports.rating_value_counts(cleaned_ratings(spark, data_dir))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, mean rating and first/last rating time."""
    return reports.movie_rating_counts(cleaned_ratings(spark, data_dir), read_movies(spark, data_dir))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, mean rating and active period."""
    return reports.user_rating_counts(cleaned_ratings(spark, data_dir))


def _tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tags(featured_ratings(spark, data_dir), ["user_id", "movie_id", "rating"])


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre tag: ratings, distinct raters and mean rating."""
    return reports.genre_rating_summary(_tag_rows(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tags in use with how many movies and ratings carry each."""
    movie_tags = explode_tags(read_movies(spark, data_dir), ["movie_id"])
    return reports.genre_vocabulary(movie_tags, _tag_rows(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line summary of the cleaned data, which is saved first as every figure reads it."""
    folder = job_dir(spark, "dataset_overview", data_dir, fresh=True)
    feats = save_table(featured_ratings(spark, data_dir), f"{folder}/features")
    return reports.dataset_overview(feats, explode_tags(feats, ["user_id"]))


def title_mean_rating(spark: SparkSession, data_dir: str, titles: list[str] | None = None) -> DataFrame:
    """Mean training rating of chosen titles (default all), lowest first."""
    return reports.title_mean_rating(save_split(spark, data_dir, titles=True).train, titles)


def title_popularity(spark: SparkSession, data_dir: str, titles: list[str] | None = None) -> DataFrame:
    """Mean rating against number of ratings for chosen titles (default all)."""
    return reports.title_popularity(save_split(spark, data_dir, titles=True).train, titles)


def age_profile(spark: SparkSession, data_dir: str, offset: float = 0.1) -> DataFrame:
    """Mean training rating per age bucket plus the display offset."""
    return reports.age_profile(save_split(spark, data_dir).train, offset)


def title_age_profile(spark: SparkSession, data_dir: str, titles: list[str] | None = None) -> DataFrame:
    """Mean training rating per age bucket for chosen titles (default all)."""
    return reports.title_age_profile(save_split(spark, data_dir, titles=True).train, titles)


def age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed rating-against-age curve for every title."""
    points = reports.title_age_profile(save_split(spark, data_dir, titles=True).train)
    return smoothing.age_trend(points)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the cleaned ratings."""
    return approx.approx_rating_quantiles(cleaned_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie over the raw history."""
    return approx.approx_distinct_raters(read_ratings(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-rated movies of the cleaned history with their counts."""
    return approx.top_movies_by_count(cleaned_ratings(spark, data_dir), 100)
