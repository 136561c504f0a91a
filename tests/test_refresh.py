"""Effects corrected update by update equal a full fit of the outcome."""

import numpy as np
import pytest

from ratinglab.operators import model as M
from ratinglab.operators import refresh


def table(spark, held):
    return spark.createDataFrame([(u, m, r) for (u, m), r in held.items()], "user_id long, movie_id long, rating double")


def test_updates_equal_a_fit(spark):
    # made up for the test: movie 0 is rated by everyone, and updates bring new users and movies
    rng = np.random.default_rng(2)
    held = {(u, 0): 4.0 for u in range(60)} | {(int(u), int(m)): 3.0 for u, m in rng.integers(0, [60, 9], (200, 2))}
    sums = refresh.first_sums(table(spark, held))
    for step in range(3):
        new = {(int(u), int(m)): float(rng.integers(1, 11)) / 2 for u, m in rng.integers(0, [70, 5 + 4 * step], (25, 2))}
        changes = spark.createDataFrame([(*k, r, held.get(k)) for k, r in new.items()],
                                        "user_id long, movie_id long, rating double, old_rating double")
        held |= new
        ratings = table(spark, held)
        sums = refresh.updated_sums(*sums, ratings, changes)
    rows, mu = M.global_mean(ratings)
    item, user = M.fit_item_user(ratings, mu, M.DEFAULT_PENALTIES["item"], M.DEFAULT_PENALTIES["user"])
    want = {("mu", None): (rows, mu)} | {("item", r["movie_id"]): (r["n"], r["item_bias"]) for r in item.collect()}
    want |= {("user", r["user_id"]): (r["n"], r["user_bias"]) for r in user.collect()}
    got = refresh.effects(*sums).collect()
    assert len(got) == len(want)
    for r in got:
        n, bias = want[r["effect"], r["movie_id"] if r["effect"] == "item" else r["user_id"]]
        assert r["n"] == n and r["bias"] == pytest.approx(bias, abs=1e-9)
