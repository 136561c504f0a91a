"""Plan checks: the model runs as JVM-side relational operators.

Fitting and scoring use no Python UDF and no pivot, and no window is
partitioned by movie or user (a movie can hold a large share of all ratings,
and a window cannot split one key across tasks).  Splits read only the
columns they need.
"""

import os
import re

import pytest

from ratinglab.operators import model as M
from ratinglab.operators.features import rating_features
from ratinglab.operators.splitting import holdout_split
from ratinglab.plans.inputs import featured_ratings, save_split
from ratinglab.sources.storage import save_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def split(spark, data_root):
    import tempfile
    folder = tempfile.mkdtemp(prefix="ratinglab-plans-", dir="/tmp")
    feats = save_table(featured_ratings(spark, os.path.join(data_root, "sf0.001")), folder + "/features")
    return save_table(holdout_split(feats), folder + "/split")


def assert_relational(plan: str):
    for bad in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "Pivot"]:
        assert bad not in plan, bad
    for window in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert "movie_id" not in window and "user_id" not in window, window


def test_fit_and_predict_plans(split, scratch_dir):
    train = split.where("part = 'train'")
    model = M.fit(train)
    for df in [model.item, model.user, model.user_tag, model.age]:
        assert_relational(physical(df))
    model = model.save(scratch_dir + "/model")
    scored = model.predict(split.where("part = 'holdout'").select("user_id", "movie_id", "rating",
                                                                  "genres", "age_bucket"))
    plan = physical(scored)
    assert_relational(plan)
    assert "Generate" not in plan


def test_split_reads_only_needed_columns(spark, data_root):
    from ratinglab.operators.splitting import quartile_cuts
    cuts = quartile_cuts(spark.read.parquet(os.path.join(data_root, "sf0.001", "ratings.parquet")))
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", cuts._jdf.queryExecution().executedPlan().toString()
                       + cuts._jdf.queryExecution().toString())
    assert scans and all(s == "struct<rating:double>" for s in scans)


def test_ratings_meet_their_users_effects_without_a_shuffle(spark, data_root):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    tables = save_split(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        model = M.fit(tables.train, sink=f"{tables.folder}/model", buckets=tables.buckets)
        blended = M.train_blend_rows(tables.train, model.item, model.user, model.user_tag, "padded")
        assert "hashpartitioning" not in physical(blended)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_release_year_is_read_once_per_movie(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 946684800)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(1, "Alpha (1995)", "Drama")], "movie_id long, title string, genres string")
    features = rating_features(ratings, movies)
    above_join = physical(features).split("BroadcastExchange")[0]
    assert "[0-9]+" in physical(features) and "[0-9]+" not in above_join
    assert features.select("release_year", "age_bucket").collect() == [(1995, 5)]
