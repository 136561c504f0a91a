"""Every job runs when the tables have no rows."""

import inspect

import pytest

from ratinglab.plans.registry import JOB_MODULES, job
from ratinglab.sources.tables import SCHEMAS

JOBS = sorted(name for module in JOB_MODULES for name, fn in vars(module).items()
              if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
              and inspect.signature(fn).return_annotation == "DataFrame")


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_folder, name):
    result = job(name)(spark, empty_folder)
    assert result.columns and result.count() >= 0
