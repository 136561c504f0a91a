"""Shared first steps of the jobs: read, clean, add features and split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.cleaning import current_ratings
from ratinglab.operators.features import rating_features
from ratinglab.operators.splitting import holdout_split, observed_cuts, with_order
from ratinglab.sources.storage import job_dir, save_table, user_buckets
from ratinglab.sources.tables import read_movies, read_ratings

OUTER_SEED = 1
INNER_SEED = 2
HOLDOUT_SHARE = 0.1

# What the model is fitted on and scored with.
MODEL_COLUMNS = ["user_id", "movie_id", "rating", "genres", "age_bucket"]


def cleaned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_ratings(spark, data_dir))


def featured_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with title, genres, release_year, rating_year, age_bucket."""
    return rating_features(cleaned_ratings(spark, data_dir), read_movies(spark, data_dir))


@dataclass
class SplitTables:
    """The saved outer split: train (T) and hold-out (H) rows with features.

    ``train_rows``, ``train_mu`` and ``train_cuts`` were observed while the
    split was written, so the fit and the inner split need no pass for them.
    The rows lie in ``buckets`` buckets by user.
    """

    folder: str
    all_rows: DataFrame
    buckets: int
    train_rows: int | None = None
    train_mu: float | None = None
    train_cuts: list[float] | None = None

    @property
    def train_mean(self) -> tuple[int, float] | None:
        if self.train_rows is None or self.train_mu is None:
            return None
        return self.train_rows, self.train_mu

    @property
    def train_quartiles(self) -> tuple[list[float], int] | None:
        if self.train_cuts is None or self.train_rows is None:
            return None
        return self.train_cuts, self.train_rows

    @property
    def train(self) -> DataFrame:
        return self.all_rows.where(F.col("part") == "train")

    @property
    def holdout(self) -> DataFrame:
        return self.all_rows.where(F.col("part") == "holdout")


def save_current_by_user(spark: SparkSession, data_dir: str, folder: str,
                         seed: int | None = None) -> tuple[DataFrame, int, tuple[list[float], int]]:
    """Write the current ratings in buckets by user; also returns the number of buckets, the rating quartile cuts and the row count.

    This is the only time that the ratings are shuffled.  With ``seed``, they
    are saved with their order in the split of that seed.
    """
    ratings = read_ratings(spark, data_dir)
    buckets = user_buckets(ratings.count())
    watch = Observation("current")
    current = current_ratings(ratings.repartition(buckets, "user_id")).observe(watch, *observed_cuts("rating"))
    saved = save_table(current if seed is None else with_order(current, seed), f"{folder}/current_ratings", buckets=buckets)
    stats = watch.get
    return saved, buckets, ([float(c) for c in stats["cuts"] or []], int(stats["n"]))


def save_split(spark: SparkSession, data_dir: str, folder: str | None = None, titles: bool = False,
               columns: list[str] | None = None, inner_order: bool = False) -> SplitTables:
    """Compute the outer split once and write it, partitioned by part.

    Later stages read the saved rows (train and hold-out prune to their own
    partition), so the split is never recomputed and its lineage ends here.
    Titles take more room than all other columns together and are only written
    with ``titles``; ``columns`` names the columns to write if not all are needed.
    With ``inner_order`` the rows also carry their order in the inner split.
    """
    folder = folder or job_dir(spark, "split", data_dir, fresh=True)
    current, buckets, cuts = save_current_by_user(spark, data_dir, folder, OUTER_SEED)
    features = rating_features(current, read_movies(spark, data_dir))
    split = holdout_split(features if titles else features.drop("title"), OUTER_SEED, HOLDOUT_SHARE, cuts=cuts)
    if columns:
        split = split.select(*columns, "part")
    if inner_order:
        split = with_order(split, INNER_SEED)
    in_train = F.col("part") == "train"
    watch = Observation("train")
    observed = split.observe(watch, *observed_cuts("rating", in_train),
                             F.avg(F.when(in_train, F.col("rating"))).alias("mu"))
    saved = save_table(observed, f"{folder}/split", partition_by=["part"], buckets=buckets)
    stats = watch.get
    return SplitTables(folder, saved, buckets, int(stats["n"]),
                       float(stats["mu"]) if stats["mu"] is not None else None,
                       [float(c) for c in stats["cuts"] or []])


def save_features_observed(spark: SparkSession, data_dir: str,
                           folder: str) -> tuple[DataFrame, tuple[list[float], int]]:
    """Write the featured ratings table, observing its rating quartile cuts
    and row count on the way.  The split then reads the table twice (bucket
    counts, assignment) instead of recomputing the cleaning each time."""
    watch = Observation("features")
    observed = featured_ratings(spark, data_dir).observe(watch, *observed_cuts("rating"))
    saved = save_table(observed, f"{folder}/features")
    stats = watch.get
    return saved, ([float(c) for c in stats["cuts"] or []], int(stats["n"]))


def save_features(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the featured ratings table."""
    return save_features_observed(spark, data_dir, folder)[0]
