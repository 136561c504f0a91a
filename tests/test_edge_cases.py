"""Edge cases of parsing, features, rounding and missing keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratinglab.functions.columns import (age_bucket, format_metric, rating_year, release_year,
                                         round_half_star, truncate_title)
from ratinglab.functions.parsing import parse_movie_line_columns, parse_rating_line_columns
from ratinglab.operators import feed, model as M
from ratinglab.operators.cleaning import current_ratings
from ratinglab.operators.features import explode_tags
from ratinglab.operators.splitting import holdout_split, order_column, stratified_split, tuning_split, with_order


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_movie_line_split_keeps_surplus_in_genres(spark):
    df = one_col(spark, ["1::a::b::c", "1::a", " 7 ::T (1999) ::Drama\r", "", "m12::X::Y"], "line string")
    rows = df.select(*parse_movie_line_columns(F.col("line"))).collect()
    assert (rows[0]["movie_id"], rows[0]["title"], rows[0]["genres"]) == (1, "a", "b::c")
    assert (rows[1]["title"], rows[1]["genres"]) == ("a", "")
    assert (rows[2]["movie_id"], rows[2]["title"], rows[2]["genres"]) == (7, "T (1999) ", "Drama")
    assert rows[3]["error"] == "empty" and rows[3]["movie_id"] is None
    assert rows[4]["error"] == "bad_id" and rows[4]["title"] is None


def test_rating_line_checks(spark):
    # Made-up feed lines covering each rejection reason.
    lines = ["1::2::3.5::1483228800", " 1 :: 2 ::4::1483228800\r", "", "   ", "1::2::3::4::5",
             "1\t2\t3\t1483228800", "1::2::４::1483228800", "1::x2::3::1483228800",
             "1::2::5.5::1483228800", "1::2::-1::1483228800", "1::2::3::1483228800000",
             "1::2::3::0", "1::2::4.0::1483228800", "1::2::n/a::1483228800"]
    rows = one_col(spark, lines, "line string").select(*parse_rating_line_columns(F.col("line"))).collect()
    errors = [r["error"] for r in rows]
    assert errors == [None, None, "empty", "empty", "field_count", "field_count", "bad_number",
                      "bad_number", "rating_range", "rating_range", "ts_range", "ts_range", None,
                      "bad_number"]
    assert (rows[1]["user_id"], rows[1]["movie_id"], rows[1]["rating"]) == (1, 2, 4.0)
    assert rows[12]["rating"] == 4.0
    assert all(r["user_id"] is None for r, e in zip(rows, errors) if e)


def test_release_year_examples(spark):
    titles = ["Beta 2 (1980)", "No Year", "Apollo 13", "Harbor 42", "X (1994) ", "1995", None]
    got = [r[0] for r in one_col(spark, titles, "t string").select(release_year("t")).collect()]
    assert got == [1980, None, 13, 42, 1994, 1995, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_rating_year_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in one_col(spark, [946684799, 946684800], "ts long")
               .select(rating_year("ts")).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == [1999, 2000]


def test_age_bucket_rounds_to_fives(spark):
    df = spark.createDataFrame([(2000 + d, 2000) for d in [-3, -2, 2, 3, 7, 8]], "ry int, rel int")
    assert [r[0] for r in df.select(age_bucket("ry", "rel")).collect()] == [-5, 0, 0, 5, 5, 10]


def test_half_star_ties_to_even_and_truncation(spark):
    got = [r[0] for r in one_col(spark, [3.25, 3.75, 2.6, 6.1], "p double").select(round_half_star("p")).collect()]
    assert got == [3.0, 4.0, 2.5, 6.0]
    t = one_col(spark, ["A" * 30, "short", "Ć" * 26], "t string").select(truncate_title("t")).collect()
    assert [len(r[0]) for r in t] == [25, 5, 25]


def test_metric_label_format(spark):
    df = one_col(spark, [0.8649, 0.86490049, 1.0, 0.123456789], "x double")
    got = [r[0] for r in df.select(format_metric("Best RMSE: ", F.col("x"))).collect()]
    assert got == ["Best RMSE: 0.8649", "Best RMSE: 0.8649", "Best RMSE: 1", "Best RMSE: 0.123457"]


def test_explode_keeps_null_and_empty_tags(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "A|A"), (4, "A|")], "id int, genres string")
    rows = sorted((r["id"], r["tag"]) for r in explode_tags(df, ["id"]).collect())
    assert rows == [(1, None), (2, ""), (3, "A"), (3, "A"), (4, ""), (4, "A")]


def test_current_ratings_picks_latest_then_greatest(spark):
    rows = [(1, 1, 3.0, 100), (1, 1, 4.0, 200), (1, 1, 2.0, 200), (1, 1, 4.0, 200), (2, 1, 6.0, 300),
            (2, 1, 1.0, None), (2, 1, 2.0, 1483228800000), (3, 1, 3.5, 50), (3, 1, None, 60)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    got = sorted(tuple(r) for r in current_ratings(df).collect())
    assert got == [(1, 1, 4.0, 200), (3, 1, 3.5, 50)]


def _split_input(spark):
    # Movie 9 is rated once; its only rating may be held out.
    rows = [(u, m, float(1 + (u * 7 + m) % 9) / 2, 2000 + m) for u in range(1, 40) for m in range(1, 6)]
    rows.append((1, 9, 4.0, 2000))
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    return df.withColumn("genres", F.lit("Drama")).withColumn("age_bucket", F.lit(None).cast("int"))


def test_holdout_split_returns_unseen_rows_to_train(spark):
    df = _split_input(spark)
    split = holdout_split(df, seed=1, share=0.5)
    assert split.count() == df.count()
    train = split.where("part = 'train'")
    held = split.where("part = 'holdout'")
    assert held.join(train, "movie_id", "left_anti").count() == 0
    assert held.join(train, "user_id", "left_anti").count() == 0
    assert split.where("movie_id = 9").first()["part"] == "train"


def test_rows_with_equal_order_digits_go_by_the_whole_md5(spark):
    # the md5s of 1:1302:1 and 1:17264:1 start with the same seven digits
    df = with_order(spark.createDataFrame([(1302, 1, 4.0), (17264, 1, 4.0)], "user_id long, movie_id long, rating double"), 1)
    assert df.select(order_column(1)).distinct().collect() == [(0x0951ac4,)]
    held = stratified_split(df, seed=1, share=0.5).where("is_holdout")
    assert held.columns == ["user_id", "movie_id", "rating", "stratum", "is_holdout"]
    assert [r["user_id"] for r in held.collect()] == [17264]


def test_tuning_split_drops_unseen_rows(spark):
    df = _split_input(spark)
    raw = stratified_split(df, seed=2, share=0.5)
    inner = tuning_split(df, seed=2, share=0.5)
    kept_test = inner.where("part = 'test'")
    assert kept_test.join(inner.where("part = 'train'"), "movie_id", "left_anti").count() == 0
    dropped = raw.where("is_holdout").count() - kept_test.count()
    assert inner.count() == df.count() - dropped


def test_predict_uses_null_age_group_and_counts_age_twice(spark):
    train = spark.createDataFrame([(1, 1, 4.0, "A", None), (2, 1, 3.0, "A", None), (1, 2, 2.0, "B", None)],
                                  "user_id long, movie_id long, rating double, genres string, age_bucket int")
    model = M.fit(train, blend="padded")
    age = model.age.first()
    assert age["age_bucket"] is None and age["n"] == 3
    # User 2 has no effect for tag B, so the blend is the age effect itself.
    test = spark.createDataFrame([(2, 2, 2.5, "B", None)], "user_id long, movie_id long, rating double, "
                                 "genres string, age_bucket int")
    row = model.predict(test).first()
    assert row["user_tag_bias"] == pytest.approx(age["age_bias"])
    assert row["pred"] == pytest.approx(model.mu + row["item_bias"] + row["user_bias"] + 2 * age["age_bias"])


def test_large_error_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, 1, 4.0, 3.0), (1, 2, 4.0, 2.9)], "user_id long, movie_id long, rating double, pred double")
    kept = df.where(F.abs(F.col("rating") - F.col("pred")) > 1).collect()
    assert [r["movie_id"] for r in kept] == [2]


def test_upsert_prefers_feed_on_equal_ts_and_is_idempotent(spark):
    history = spark.createDataFrame([(1, 1, 3.0, 100), (1, 2, 4.0, 100), (1, 3, 2.0, 300)],
                                    "user_id long, movie_id long, rating double, ts long")
    valid = spark.createDataFrame([(10, 1, 1, 5.0, 100), (11, 1, 2, 1.0, 90), (12, 1, 3, 4.5, 300),
                                   (13, 1, 3, 3.5, 300), (14, 2, 1, 2.0, 50)],
                                  "seq long, user_id long, movie_id long, rating double, ts long")
    once = feed.upsert_ratings(history, valid)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, 1, 5.0, 100, "feed"), (1, 2, 4.0, 100, "history"), (1, 3, 3.5, 300, "feed"),
                   (2, 1, 2.0, 50, "feed")]
    twice = feed.upsert_ratings(history, valid.unionByName(valid))
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_dedupe_keeps_first_delivery(spark):
    t0 = dt.datetime(2017, 1, 1)
    valid = spark.createDataFrame([(5, t0 + dt.timedelta(hours=2), "web", 1, 1, 4.0, 10),
                                   (3, t0, "web", 1, 1, 4.0, 10), (4, t0, "ios", 1, 1, 3.0, 10)],
                                  "seq long, arrived_at timestamp, source string, user_id long, "
                                  "movie_id long, rating double, ts long")
    got = sorted((r["seq"], r["rating"]) for r in feed.dedupe_submissions(valid).collect())
    assert got == [(3, 4.0), (4, 3.0)]
