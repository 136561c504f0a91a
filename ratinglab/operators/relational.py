"""Join and reshaping helpers with the null semantics the model needs.

Grouping treats null keys as one group, but a plain equi-join drops them;
these joins match null to null on the columns named null-safe, so a title
without a year finds its own age-bucket effect and a movie without genres
its user's null-tag effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   null_safe: tuple[str, ...] | None = None) -> DataFrame:
    """Join on ``keys``, matching nulls on the keys in ``null_safe`` (all by
    default).  The output keeps one copy of each key column (the left one)."""
    safe = set(keys if null_safe is None else null_safe)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"]) if k in safe else left[k] == renamed[f"_r_{k}"]
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column the two sides share, nulls matching nulls."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural_join needs at least one shared column")
    return null_safe_join(left, right, shared, how)


def row_mean(*cols: Column | str) -> Column:
    """Mean across columns skipping nulls; null when every input is null."""
    values = F.array_compact(F.array(*[F.col(c) if isinstance(c, str) else c for c in cols]))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values).cast("double"))
