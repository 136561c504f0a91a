"""A hand-sized example of the four-effect model, worked out independently
with a wide table and positional slices (values as in the project's fixture
notes)."""

import math

import pytest
from pyspark.sql import functions as F

from ratinglab.operators import model as M
from ratinglab.operators.features import add_features

Y2000, Y2005 = 946684800, 1104537600

MOVIES = [(1, "Alpha (1995)", "Action|Comedy"), (2, "Beta 2 (1980)", "Drama"),
          (3, "Gamma, The (2001)", "Action|Drama|Sci-Fi"), (4, "Delta (1950)", "Western")]
TRAIN = [(1, 1, 5.0, Y2000), (1, 2, 3.0, Y2000), (1, 4, 4.0, Y2000), (2, 1, 4.0, Y2005),
         (2, 3, 2.5, Y2005), (3, 2, 1.0, Y2005), (3, 3, 3.5, Y2000), (3, 4, 5.0, Y2000)]
TEST = [(1, 3, 4.0, Y2005), (2, 2, 2.0, Y2000), (2, 4, 4.5, Y2005), (3, 1, 3.0, Y2005)]


def featured(spark, rows):
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    return add_features(ratings.join(movies, "movie_id", "left")
                        .select("user_id", "movie_id", "rating", "ts", "title", "genres"))


@pytest.fixture(scope="module")
def fitted(spark):
    return M.fit(featured(spark, TRAIN), blend="padded")


def by_key(df, keys, value):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r[value] for r in df.collect()}


def test_mu_item_user(fitted):
    assert fitted.mu == pytest.approx(3.5)
    items = by_key(fitted.item, ["movie_id"], "item_bias")
    assert items == pytest.approx({1: 0.444444, 2: -0.666667, 3: -0.222222, 4: 0.444444}, abs=1e-6)
    users = by_key(fitted.user, ["user_id"], "user_bias")
    assert users == pytest.approx({1: 0.170370, 2: -0.111111, 3: -0.074074}, abs=1e-6)


def test_user_tag_effects(fitted):
    tags = by_key(fitted.user_tag, ["user_id", "tag"], "tag_bias")
    expected = {(1, "Action"): 0.055324, (1, "Comedy"): 0.055324, (1, "Drama"): -0.000231,
                (1, "Western"): -0.007176, (2, "Action"): -0.029412, (2, "Comedy"): 0.010417,
                (2, "Drama"): -0.041667, (2, "Sci-Fi"): -0.041667, (3, "Action"): 0.018519,
                (3, "Drama"): -0.086057, (3, "Sci-Fi"): 0.018519, (3, "Western"): 0.070602}
    assert tags == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("blend,ages", [
    ("padded", {0: 0.015575, 5: 0.008219, 10: 0.010002, 20: -0.004227, 25: -0.079962, 50: 0.042498}),
    ("plain", {0: 0.014887, 5: 0.009126, 10: 0.008389, 20: -0.000165, 25: -0.079676, 50: 0.043245}),
])
def test_age_effects_per_blend(spark, blend, ages):
    model = M.fit(featured(spark, TRAIN), blend=blend)
    assert by_key(model.age, ["age_bucket"], "age_bias") == pytest.approx(ages, abs=1e-6)


@pytest.mark.parametrize("blend,blends,preds,rmse", [
    ("padded", {(1, 3): 0.021104, (2, 2): -0.022947, (2, 4): 0.0, (3, 1): 0.014260},
     {(1, 3): 3.477471, (2, 2): 2.695048, (2, 4): 3.833333, (3, 1): 3.894632}, 0.707273),
    ("plain", {(1, 3): 0.027546, (2, 2): -0.041667, (2, 4): 0.0, (3, 1): 0.018519},
     {(1, 3): 3.484821, (2, 2): 2.680390, (2, 4): 3.833333, (3, 1): 3.897278}, 0.703188),
])
def test_predictions_per_blend(spark, blend, blends, preds, rmse):
    model = M.fit(featured(spark, TRAIN), blend=blend)
    scored = model.predict(featured(spark, TEST).select("user_id", "movie_id", "rating", "genres",
                                                        "age_bucket"), blend=blend)
    assert scored.count() == len(TEST)
    assert by_key(scored, ["user_id", "movie_id"], "user_tag_bias") == pytest.approx(blends, abs=1e-6)
    assert by_key(scored, ["user_id", "movie_id"], "pred") == pytest.approx(preds, abs=1e-6)
    err = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("pred")) ** 2))).first()[0]
    assert err == pytest.approx(rmse, abs=1e-6)


def test_zero_penalty_is_plain_mean_and_shrinkage_grows(spark):
    train = featured(spark, TRAIN)
    plain = by_key(M.shrunk_mean(train, ["movie_id"], F.col("rating") - 3.5, 0.0, "b"), ["movie_id"], "b")
    assert plain == pytest.approx({1: 1.0, 2: -1.5, 3: -0.5, 4: 1.0})
    last = None
    for lam in [0.0, 1.0, 5.0, 50.0]:
        cur = by_key(M.shrunk_mean(train, ["movie_id"], F.col("rating") - 3.5, lam, "b"), ["movie_id"], "b")
        if last is not None:
            assert all(abs(cur[k]) <= abs(last[k]) + 1e-12 for k in cur)
        last = cur


def test_long_form_and_snapshot_roundtrip(spark, scratch_dir):
    model = M.fit(featured(spark, TRAIN))
    long_form = model.long_form()
    counts = {r["effect"]: r["count"] for r in long_form.groupBy("effect").count().collect()}
    assert counts == {"mu": 1, "item": 4, "user": 3, "user_tag": 12, "age": 6}
    saved = model.save(scratch_dir + "/model")
    restored = M.BiasModel.load(spark.newSession(), scratch_dir + "/model")
    test = featured(spark, TEST).select("user_id", "movie_id", "rating", "genres", "age_bucket")
    a = by_key(saved.predict(test), ["user_id", "movie_id"], "pred")
    b = by_key(restored.predict(test), ["user_id", "movie_id"], "pred")
    assert a == pytest.approx(b, abs=1e-12)
    assert math.isclose(restored.mu, model.mu)
