"""Look up a job function by name across the job modules."""

from __future__ import annotations

from ratinglab.plans import (data_jobs, model_jobs, report_jobs,
                             tuning_jobs)

JOB_MODULES = [data_jobs, model_jobs, tuning_jobs, report_jobs]


def job(name: str):
    """The public job called ``name`` (defined in its module, not imported)."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise KeyError(name)
