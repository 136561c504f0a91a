"""Jobs that keep state follow their input: any path form, reruns, stops and replaced files."""

import pytest
from pyspark.sql import functions as F

from ratinglab.functions.parsing import parse_movie_line_columns, parse_rating_line_columns
from ratinglab.plans import model_jobs
from ratinglab.sources.tables import read_movies, read_rating_feed, read_ratings

DAY = 86_400


@pytest.fixture
def feed_folder(spark, scratch_dir):
    """A small invented history and catalogue, and a function that writes the feed's lines."""
    spark.createDataFrame([(u, m, 3.0, 1_300_000_000 + u) for u in range(1, 9) for m in (1, 2)],
                          "user_id long, movie_id long, rating double, ts long").write.parquet(f"{scratch_dir}/ratings.parquet")
    spark.createDataFrame([(1, "One (2001)", "Drama|drama"), (2, "Two (2002)", "`War|row_mean|"), (3, "Three", None)],
                          "movie_id long, title string, genres string").write.parquet(f"{scratch_dir}/movies.parquet")

    def write(lines, mode="append"):
        rows = spark.createDataFrame(list(lines), "seq long, line string").select(
            "seq", F.timestamp_seconds(F.col("seq") + 1_483_228_800).alias("arrived_at"), F.lit("web").alias("source"), "line")
        rows.coalesce(1).write.mode(mode).parquet(f"{scratch_dir}/rating_feed.parquet")
        return scratch_dir

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def line(seq, user=1, movie=1, ts=1_483_228_800):
    return seq, f"{user}::{movie}::4::{ts}"


def test_fields_that_end_in_a_line_feed_are_not_numbers(spark):
    lines = spark.createDataFrame([("1\n::2::4::1300000000",), ("1::2::4\n::1300000000",), ("1::2::4::1300000000\r",)], "line string")
    assert [r["error"] for r in lines.select(*parse_rating_line_columns(F.col("line"))).collect()] == ["bad_number", "bad_number", None]
    lines = spark.createDataFrame([("1::A::B\r\r",), ("1\n::A::B",)], "line string")
    got = [tuple(r) for r in lines.select(*parse_movie_line_columns(F.col("line"))).collect()]
    assert got == [(1, "A", "B\r", None), (None, None, None, "bad_id")]


def test_wide_table_names_every_tag(spark, feed_folder):
    folder = feed_folder([line(1)])
    names = {r["tag"]: r["column_name"] for r in model_jobs.user_genre_effects_wide_columns(spark, folder).collect()}
    assert names == {"Drama": "Drama#4472616d61", "drama": "drama#6472616d61", "`War": "`War", "row_mean": "row_mean", "": "(empty)"}
    wide = model_jobs.user_genre_wide(spark, folder)
    assert set(wide.columns) == {"user_id", "movie_id", *names.values(), "row_mean#"}
    assert wide.count() == len({(r["user_id"], r["movie_id"]) for r in wide.select("user_id", "movie_id").collect()})


def test_natural_join_keeps_every_training_rating(spark, feed_folder):
    folder = feed_folder([line(1)])
    got = model_jobs.natural_join_predictions(spark, folder).collect()
    split, model = model_jobs.fitted_model(spark, folder)
    staged = {(r["user_id"], r["movie_id"]): r["pred_item_user"] for r in model.predict_staged(split.train).collect()}
    assert {(r["user_id"], r["movie_id"]): pytest.approx(r["predicted_rating"]) for r in got} == staged and len(got) == len(staged)
