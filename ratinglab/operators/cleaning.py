"""Cleaning and data-quality checks for the rating history and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import is_half_star, is_usable_rating, is_valid_ts, release_year


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One usable rating per (user_id, movie_id): the latest one.

    Usable means on the star scale with 0 < ts < 10^10.  Among a pair's usable
    rows the greatest ts wins and, on equal ts, the greater rating; exact
    repeats collapse.

    A usable row's (ts, rating) order is packed into one long,
    ``ts * 16 + 2 * rating`` (2 * rating is 1..10), so the latest row is a plain
    ``max`` that Spark hash-aggregates map-side: a pair repeated many times
    costs nothing extra in the shuffle.
    """
    packed = F.col("ts") * 16 + (F.col("rating") * 2).cast("long")
    latest = (ratings.where(is_usable_rating("rating", "ts"))
              .groupBy("user_id", "movie_id")
              .agg(F.max(packed).alias("_best")))
    return latest.select("user_id", "movie_id",
                         ((F.col("_best") % 16).cast("double") / 2).alias("rating"),
                         F.floor(F.col("_best") / 16).cast("long").alias("ts"))


def _stack_counts(df: DataFrame, names: list[str], value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per check."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (check, {value_col})")


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows of the history failing each check; a row may fail several.

    Checks: null_rating, rating_out_of_scale, null_ts, ts_out_of_range,
    unknown_movie (movie_id not in the catalogue), exact_repeat (rows minus
    distinct rows) and repeated_pair (rows minus distinct (user, movie)).
    """
    per_row = ratings.agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ~is_half_star("rating")).alias("rating_out_of_scale"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("ts").isNotNull() & ~is_valid_ts("ts")).alias("ts_out_of_range"),
    )
    # Count rows per movie first so the hot featured movie is one row before the join.
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("rows"))
    unknown = (per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")
               .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("unknown_movie")))
    # the distinct rows of each pair give both counts of repeats
    distinct = (ratings.select("user_id", "movie_id", "rating", "ts").distinct()
                .groupBy("user_id", "movie_id").agg(F.count("*").alias("rows"))
                .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("_distinct_rows"), F.count("*").alias("_distinct_pairs")))
    wide = (per_row.crossJoin(unknown).crossJoin(distinct)
            .withColumn("exact_repeat", F.col("_rows") - F.col("_distinct_rows"))
            .withColumn("repeated_pair", F.col("_rows") - F.col("_distinct_pairs")))
    names = ["null_rating", "rating_out_of_scale", "null_ts", "ts_out_of_range",
             "unknown_movie", "exact_repeat", "repeated_pair"]
    return _stack_counts(wide, names, "rows")


def validate_movies(movies: DataFrame) -> DataFrame:
    """Catalogue rows failing each check.

    Checks: no_release_year, null_genres, empty_genres, no_genres_listed,
    shared_title (every row whose title another movie_id also has) and
    edge_blank (title starts or ends with a blank).
    """
    title = F.col("title")
    per_row = movies.agg(
        F.count_if(release_year("title").isNull()).alias("no_release_year"),
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
        F.count_if(F.col("genres") == "").alias("empty_genres"),
        F.count_if(F.col("genres") == "(no genres listed)").alias("no_genres_listed"),
        F.count_if(title.startswith(" ") | title.endswith(" ")).alias("edge_blank"),
    )
    shared = (movies.groupBy("title").agg(F.count_distinct("movie_id").alias("ids"),
                                          F.count("*").alias("rows"))
              .where(F.col("ids") > 1)
              .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("shared_title")))
    names = ["no_release_year", "null_genres", "empty_genres", "no_genres_listed",
             "shared_title", "edge_blank"]
    return _stack_counts(per_row.crossJoin(shared), names, "movies")


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, over all history rows.

    The anti join runs first so only the orphan rows (a tiny share) reach the
    distinct-user count.
    """
    orphans = ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
    return (orphans.groupBy("movie_id")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("user_id").alias("users"),
                 F.max("ts").alias("last_ts")))
