"""Jobs without a SQL statement of their result, checked by exact relations
with other jobs or a direct recomputation in pandas."""

import os

import pytest
from pyspark.sql import functions as F

from ratinglab.operators import model as M
from ratinglab.plans import model_jobs, tuning_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_full_sample_sweep_equals_full_tuning(spark, small):
    sampled = {(r["stage"], r["lam"]): (r["rows"], r["rmse"], r["is_best"])
               for r in tuning_jobs.sampled_penalty_sweep(spark, small, share=1.0).collect()}
    full = {(r["stage"], r["lam"]): (r["rows"], r["rmse"], r["is_best"])
            for r in tuning_jobs.tune_all_penalties(spark, small).collect()}
    assert sampled.keys() == full.keys()
    for k in full:
        assert sampled[k][0] == full[k][0] and sampled[k][2] == full[k][2]
        assert sampled[k][1] == pytest.approx(full[k][1], rel=1e-9)


def test_tune_and_refit_uses_best_penalties_and_refits(spark, small):
    out = tuning_jobs.tune_and_refit(spark, small).first()
    best = {r["stage"]: r["lam"] for r in tuning_jobs.best_penalty(spark, small).collect()}
    # The sample folder has far fewer training rows than the subset size, so
    # the subset is the whole training split and the tuning is the same.
    assert (out["lam_item"], out["lam_user"], out["lam_user_tag"], out["lam_age"]) == (
        best["item"], best["user"], best["user_tag"], best["age"])
    split, _ = model_jobs.fitted_model(spark, small)
    assert out["subset_rows"] == split.train.count()
    model = M.fit(split.train, best)
    scored = model.predict(split.holdout.select("user_id", "movie_id", "rating", "genres", "age_bucket"))
    direct = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("pred")) ** 2))).first()[0]
    assert out["rmse"] == pytest.approx(direct, rel=1e-9)


def test_wide_genre_table_agrees_with_long_form_blend(spark, small):
    wide = model_jobs.user_genre_wide(spark, small)
    tag_cols = [c for c in wide.columns if c not in ("user_id", "movie_id", "row_mean")]
    filled = sum(F.when(F.col(f"`{c}`").isNotNull(), 1).otherwise(0) for c in tag_cols)
    cells = wide.select("user_id", "movie_id", "row_mean", filled.alias("cells"))
    blend = model_jobs.user_tag_blend(spark, small)
    joined = cells.join(blend, ["user_id", "movie_id"])
    assert joined.count() == blend.count() == wide.count()
    # Where a rating's tags are all distinct, one cell per tag row is filled and
    # the wide row mean is the long-form plain mean S / k.
    for r in joined.where(F.col("cells") == F.col("k")).collect():
        assert r["row_mean"] == pytest.approx(r["user_tag_bias_clean"], abs=1e-12)
    assert joined.where(F.col("cells") > F.col("k")).count() == 0


def test_a_sample_of_every_row_hashes_none(spark, small, monkeypatch):
    monkeypatch.setattr(tuning_jobs, "hash_order_key", None)
    curves = tuning_jobs.sampled_penalty_sweep(spark, small, share=1.0)
    assert curves.count() == 164
