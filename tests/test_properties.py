"""Laws of the splits, the one-pass sweep and the approximate aggregates."""

import os

import pytest
from pyspark.sql import functions as F

from ratinglab.operators import approx
from ratinglab.operators import model as M
from ratinglab.operators.splitting import first_n, holdout_split, stratified_split
from ratinglab.plans.inputs import featured_ratings
from ratinglab.sources.storage import save_table


@pytest.fixture(scope="module")
def features(spark, data_root):
    import tempfile
    path = tempfile.mkdtemp(prefix="ratinglab-props-", dir="/tmp") + "/features"
    return save_table(featured_ratings(spark, os.path.join(data_root, "sf0.01")), path)


def test_split_is_complete_disjoint_and_exact(features):
    split = stratified_split(features, seed=1, share=0.1)
    assert split.count() == features.count()
    per = split.groupBy("stratum").agg(F.count("*").alias("n"), F.sum(F.col("is_holdout").cast("int")).alias("h"))
    for r in per.collect():
        assert r["h"] == -(-r["n"] // 10)


def test_split_ignores_partitioning(spark, features):
    a = stratified_split(features, 1, 0.1).where("is_holdout").select("user_id", "movie_id")
    shuffled = save_table(features.repartition(13, "rating").sortWithinPartitions(F.rand(3)),
                          features.inputFiles()[0].rsplit("/", 2)[0] + "/features_shuffled")
    b = stratified_split(shuffled, 1, 0.1).where("is_holdout").select("user_id", "movie_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_holdout_users_and_movies_are_in_train(features):
    split = holdout_split(features, 1, 0.1)
    train, held = split.where("part = 'train'"), split.where("part = 'holdout'")
    assert split.count() == features.count()
    assert held.join(train, "user_id", "left_anti").count() == 0
    assert held.join(train, "movie_id", "left_anti").count() == 0


def test_first_n_matches_sorted_prefix(spark, features):
    keys = ["user_id", "movie_id"]
    total = features.count()
    for n, bins in [(0, 7), (1, 7), (777, 7), (778, 10_000), (total - 1, 3), (total, 7), (10 ** 9, 7)]:
        got = first_n(features.select(*keys), n, keys, bins)
        want = features.select(*keys).orderBy(*keys).limit(min(n, total))
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_first_n_with_one_busy_user_and_distant_ids(spark):
    rows = [(-(2 ** 63), 5)] + [(7, m) for m in range(0, 3000, 3)] + [(2 ** 63 - 1, 2 ** 62), (2 ** 63 - 1, 2 ** 62 + 1)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long")
    for n in [1, 2, 500, 1001, 1002]:
        got = first_n(df, n, ["user_id", "movie_id"])
        assert sorted(map(tuple, got.collect())) == sorted(rows)[:n]
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_approximate_aggregates_meet_their_bounds(spark, features):
    n = features.count()
    ranks = sorted(r["rating"] for r in features.select("rating").collect())
    for r in approx.approx_rating_quantiles(features).collect():
        target = r["p"] * n
        positions = [i + 1 for i, v in enumerate(ranks) if v == r["value"]]
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1
    exact = {r["movie_id"]: r["u"] for r in features.groupBy("movie_id").agg(F.count_distinct("user_id").alias("u")).collect()}
    for r in approx.approx_distinct_raters(features).collect():
        assert abs(r["raters"] - exact[r["movie_id"]]) <= 0.1 * exact[r["movie_id"]]
    top = approx.top_movies_by_count(features, 10).collect()
    counts = sorted(features.groupBy("movie_id").count().collect(), key=lambda r: (-r["count"], r["movie_id"]))
    assert [r["movie_id"] for r in top] == [r["movie_id"] for r in counts[:10]]
