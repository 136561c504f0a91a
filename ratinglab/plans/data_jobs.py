"""Jobs that clean, check, enrich and split the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratinglab.functions.columns import release_year as release_year_of
from ratinglab.functions.columns import truncate_title
from ratinglab.operators import cleaning, features
from ratinglab.operators.splitting import hash_sample, rating_quartiles as quartile_table
from ratinglab.operators.splitting import stratified_split as stratify
from ratinglab.operators.splitting import tuning_split as inner_split
from ratinglab.plans.inputs import (HOLDOUT_SHARE, INNER_SEED, OUTER_SEED, cleaned_ratings,
                                    featured_ratings, save_features, save_features_observed,
                                    save_split)
from ratinglab.sources.storage import job_dir, save_table
from ratinglab.sources.tables import read_movies, read_ratings


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned history, one usable (latest) rating per user and movie; saved."""
    folder = job_dir(spark, "current_ratings", data_dir, fresh=True)
    return save_table(cleaned_ratings(spark, data_dir), f"{folder}/current_ratings")


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare job: cleaned ratings with catalogue columns and time features; saved."""
    folder = job_dir(spark, "rating_features", data_dir, fresh=True)
    return save_features(spark, data_dir, folder)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with title and genres (null for movies not in the catalogue)."""
    return features.enrich_ratings(cleaned_ratings(spark, data_dir), read_movies(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per featured rating and genre tag."""
    return features.explode_genres(featured_ratings(spark, data_dir))


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's release year read from the end of its title."""
    return read_movies(spark, data_dir).select("movie_id", "title",
                                               release_year_of("title").alias("release_year"))


def truncate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display titles cut to 25 characters."""
    return read_movies(spark, data_dir).select("movie_id", "title",
                                               truncate_title("title").alias("title_25"))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report on the rating history."""
    return cleaning.validate_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def validate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report on the catalogue."""
    return cleaning.validate_movies(read_movies(spark, data_dir))


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with rows, users and last ts."""
    return cleaning.unknown_movie_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile strata of the cleaned ratings: cut points and rows per stratum."""
    folder = job_dir(spark, "rating_quartiles", data_dir, fresh=True)
    return quartile_table(save_table(cleaned_ratings(spark, data_dir), f"{folder}/current"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 10% hold-out with exact counts per rating stratum."""
    folder = job_dir(spark, "stratified_split", data_dir, fresh=True)
    feats, cuts = save_features_observed(spark, data_dir, folder)
    return stratify(feats, OUTER_SEED, HOLDOUT_SHARE, cuts=cuts).select("user_id", "movie_id", "stratum",
                                                             "is_holdout")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer train/hold-out split; the split table is saved."""
    split = save_split(spark, data_dir)
    return split.all_rows.select("user_id", "movie_id", "rating", "part")


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner train/test split of the outer train for penalty tuning."""
    split = save_split(spark, data_dir)
    inner = inner_split(split.train.drop("part"), INNER_SEED, HOLDOUT_SHARE, cuts=split.train_quartiles)
    return inner.select("user_id", "movie_id", "rating", "age_bucket", "part")


def random_ratings_sample(spark: SparkSession, data_dir: str, n: int = 5,
                          seed: int = 1) -> DataFrame:
    """Exactly n current ratings drawn without replacement, reproducible from seed."""
    return hash_sample(cleaned_ratings(spark, data_dir), n, seed, ["user_id", "movie_id"])
