"""Every job that has a SQL statement of its result matches DuckDB."""

import os

import pytest

from helpers import assert_same_rows, duck_rows
from ratinglab.plans.oracle import sql_text
from ratinglab.plans.registry import job

ORDERED = {"large_errors", "top_movies_shrunk", "title_mean_rating", "title_popularity"}


@pytest.mark.parametrize("name", ["holdout_rmse", "tune_all_penalties",
                                  "validate_ratings", "age_trend"])
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    expected = duck_rows(sql_text(name), data_dir)
    assert_same_rows(job(name)(spark, data_dir), expected, tol=1e-9, ordered=name in ORDERED)
