"""Local quadratic regression (tricube weights, span 0.75) of rating on age.

For a title with m points and q = floor(0.75 m), the curve at x0 is the value
at x0 of the weighted least-squares quadratic, with weights
(1 - (|x - x0| / h)^3)^3 inside h, the distance from x0 to its q-th nearest
point (x0 itself counted).  The value is null when fewer than three points
have positive weight or h is 0.

Points are first aggregated to one row per (title, age bucket), so a title
holds at most one per bucket however many ratings it has.  They are gathered in
an array per title, and the fit at each of them is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 0.75


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def local_quadratic(points: Column, at: Column, span: float = SPAN) -> Column:
    """The smoothed value at ``at`` of a series of (x, y) structs with different x; null where undefined."""
    distance = F.array_sort(F.transform(points, lambda p: F.abs(p["x"] - at)))
    width = F.get(distance, F.floor(F.lit(span) * F.size(points)).cast("int") - 1)
    near = F.filter(points, lambda p: F.abs(p["x"] - at) < width)

    def weight(p: Column) -> Column:
        inner = F.lit(1.0) - F.pow(F.abs(p["x"] - at) / width, F.lit(3.0))
        return inner * inner * inner
    weighted = F.transform(near, lambda p: F.struct((p["x"] - at).alias("d"), p["y"].alias("y"), weight(p).alias("w")))

    def moment(k: int, of_y: bool) -> Column:
        def term(p: Column) -> Column:
            value = p["w"] * p["y"] if of_y else p["w"]
            for _ in range(k):
                value = value * p["d"]
            return value
        return _sum(F.transform(weighted, term))
    moments = F.array(*[moment(k, False) for k in range(5)], *[moment(k, True) for k in range(3)],
                      F.size(F.filter(weighted, lambda p: p["w"] > 0)).cast("double"))

    def solved(m: Column) -> Column:
        s, t = [m[k] for k in range(5)], [m[k] for k in range(5, 8)]
        curvature = s[2] * s[4] - s[3] * s[3]
        whole = s[0] * curvature - s[1] * (s[1] * s[4] - s[3] * s[2]) + s[2] * (s[1] * s[3] - s[2] * s[2])
        level = t[0] * curvature - s[1] * (t[1] * s[4] - s[3] * t[2]) + s[2] * (t[1] * s[3] - s[2] * t[2])
        return F.when(m[8] >= 3, F.try_divide(level, whole))
    # a one-element array gives the moments a name, so that each is summed once
    return F.get(F.transform(F.array(moments), solved), F.lit(0))


def age_trend(points: DataFrame) -> DataFrame:
    """Smoothed curve per title over (title, age_bucket, avg_rating) points; null buckets are left out."""
    point = F.struct(F.col("age_bucket").cast("double").alias("x"), F.col("avg_rating").alias("y"))
    titles = points.where("age_bucket IS NOT NULL").groupBy("title").agg(F.array_sort(F.collect_list(point)).alias("_points"))
    return (titles.select("title", "_points", F.explode("_points").alias("_at"))
            .select("title", F.col("_at.x").cast("int").alias("age_bucket"), F.col("_at.y").alias("avg_rating"),
                    local_quadratic(F.col("_points"), F.col("_at.x")).alias("trend")))
