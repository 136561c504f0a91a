"""Reproducible stratified hold-out splits, ordered subsets and samples.

A row's place in the random order is the md5 of ``seed:user_id:movie_id``, so
a split depends only on the data and the seed, never on partitioning, row
order or the engine.  Per stratum the first ``ceil(n * share)`` rows in that
order are held out.

Ranking all rows of a stratum with one window would put a whole stratum (a
quarter of the data) in one task.  Instead rows are counted per (stratum, hash
prefix); a running sum over that small table finds, per stratum, the one
prefix bucket where the cut falls (at most one row per stratum, so it is
broadcast).  Ranking only the rows of those buckets gives each stratum's last
held-out row, which comes to the driver as a literal like the quartile cut
points.  The split itself is then a projection: a row is held out when its
(md5, user_id, movie_id) is not after its stratum's threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import exact_ceil_share, hash_order_key

QUARTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]

# Hex digits of the md5 that a saved order column holds; as a number they fit an int.
ORDER_DIGITS = 7


def order_column(seed: int) -> str:
    return f"_order_{seed}"


def with_order(df: DataFrame, seed: int) -> DataFrame:
    """Add the first digits of each row's md5 for ``seed`` as a number, unless they are there.

    A split reads its rows several times.  If they were saved with this column,
    it hashes only the few rows whose digits equal those of a threshold.
    """
    if order_column(seed) in df.columns:
        return df
    digits = F.substring(hash_order_key(seed, "user_id", "movie_id"), 1, ORDER_DIGITS)
    return df.withColumn(order_column(seed), F.conv(digits, 16, 10).cast("int"))


def quartile_cuts(df: DataFrame, value: str = "rating") -> DataFrame:
    """One row: ``cuts``, the distinct 0/25/50/75/100% quantiles sorted, and ``n``.

    Quantiles interpolate linearly between order statistics at position
    (n-1)p.  ``percentile`` keeps a count per distinct value, which is a few
    entries for star ratings, and is combined map-side.
    """
    q = F.percentile(F.col(value), QUARTILE_PROBS)
    return df.agg(F.array_sort(F.array_distinct(q)).alias("cuts"), F.count("*").alias("n"))


def collect_cuts(df: DataFrame, value: str = "rating") -> tuple[list[float], int]:
    """The sorted distinct quartile cut points (at most five) and the row count."""
    row = quartile_cuts(df, value).first()
    return [float(c) for c in (row["cuts"] or [])], int(row["n"])


def stratum_expr(value: Column, cuts: list[float]) -> Column:
    """Stratum number (1 = lowest) for sorted distinct ``cuts``.

    Intervals are closed on the right and the first also on the left, so a
    value belongs to the first stratum whose upper cut it does not exceed.
    The cuts are literals, so the expression stays inside generated code.
    """
    inner = cuts[1:-1]
    expr = F.lit(len(inner) + 1)
    for i in range(len(inner), 0, -1):
        expr = F.when(value <= F.lit(inner[i - 1]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def assign_strata(df: DataFrame, value: str = "rating",
                  cuts: list[float] | None = None) -> DataFrame:
    """Add ``stratum`` (rating quartile) to every row."""
    if cuts is None:
        cuts, _ = collect_cuts(df, value)
    return df.withColumn("stratum", stratum_expr(F.col(value), cuts))


def rating_quartiles(df: DataFrame, value: str = "rating") -> DataFrame:
    """Strata with their lower and upper cut and row count."""
    spark = df.sparkSession
    cuts, _ = collect_cuts(df, value)
    if len(cuts) == 1:
        bounds = [(1, cuts[0], cuts[0])]
    else:
        bounds = [(i, cuts[i - 1], cuts[i]) for i in range(1, len(cuts))]
    bounds_df = spark.createDataFrame(bounds, "stratum int, lower double, upper double")
    counts = assign_strata(df, value, cuts).groupBy("stratum").agg(F.count("*").alias("rows"))
    return (F.broadcast(bounds_df).join(counts, "stratum", "left")
            .select("stratum", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows")))


def prefix_digits(n: int, strata: int) -> int:
    """Hex digits of the md5 prefix used to bucket rows before ranking.

    With B buckets per stratum the bucket table has about ``strata * B`` rows
    and a boundary bucket about ``n / (strata * B)``; B near the square root
    of the stratum size keeps both small (a million rows at 10^13 ratings).
    """
    per_stratum = max(1, n // max(1, strata))
    target = math.sqrt(per_stratum)
    digits = 1
    while 16 ** digits < target and digits < 8:
        digits += 1
    return digits


def observed_cuts(value: str = "rating", where: Column | None = None) -> list[Column]:
    """Aggregates for ``DataFrame.observe``: row count ``n`` and sorted distinct
    quartile cuts ``cuts`` of ``value`` (over rows where ``where`` holds).

    Observing them while a table is written gives the split its cut points
    without another pass over the data.
    """
    v = F.col(value) if where is None else F.when(where, F.col(value))
    n = F.count("*") if where is None else F.count_if(where)
    return [n.alias("n"), F.array_sort(F.array_distinct(F.percentile(v, QUARTILE_PROBS))).alias("cuts")]


def stratified_split(df: DataFrame, seed: int = 1, share: float = 0.1,
                     value: str = "rating", cuts: tuple[list[float], int] | None = None) -> DataFrame:
    """Add ``stratum`` and ``is_holdout`` to every row of ``df``.

    ``df`` must be unique on (user_id, movie_id) and should be a saved table:
    it is read once per small job below.  Per stratum of n rows, the
    ceil(n * share) rows first in md5 order are held out.

    Two small jobs (one when the cut points were observed already) locate, per
    stratum, the last held-out row in md5 order
    (its threshold); the split itself is then a projection comparing each
    row's (md5, user_id, movie_id) with its stratum's threshold, so it needs
    no window, join or shuffle of the full table and can be recomputed
    anywhere.
    """
    df = with_order(df, seed)
    thresholds = holdout_thresholds(df, seed, share, value, cuts)
    cuts = thresholds["cuts"]
    digits, h = F.col(order_column(seed)), hash_order_key(seed, "user_id", "movie_id")
    held = F.lit(False)
    for stratum, (t_h, t_user, t_movie) in thresholds["by_stratum"].items():
        below = ((h < F.lit(t_h))
                 | ((h == F.lit(t_h)) & ((F.col("user_id") < F.lit(t_user))
                                         | ((F.col("user_id") == F.lit(t_user))
                                            & (F.col("movie_id") <= F.lit(t_movie))))))
        t_digits = F.lit(int(t_h[:ORDER_DIGITS], 16))
        held = F.when(F.col("stratum") == F.lit(stratum),
                      F.when(digits == t_digits, below).otherwise(digits < t_digits)).otherwise(held)
    return (df.withColumn("stratum", stratum_expr(F.col(value), cuts))
            .withColumn("is_holdout", held).drop(order_column(seed)))


def holdout_thresholds(df: DataFrame, seed: int, share: float, value: str = "rating",
                       known_cuts: tuple[list[float], int] | None = None) -> dict:
    """Cut points and, per stratum, the (md5, user_id, movie_id) of its last
    held-out row.  Everything returned is bounded by the number of strata.
    ``known_cuts`` (cuts, n), when already observed, saves a pass."""
    cuts, n = known_cuts if known_cuts is not None else collect_cuts(df, value)
    strata = max(1, len(cuts) - 1)
    digits = min(prefix_digits(n, strata), ORDER_DIGITS)
    bucket = F.shiftright(order_column(seed), 4 * (ORDER_DIGITS - digits))
    keyed = with_order(df, seed).select("user_id", "movie_id", stratum_expr(F.col(value), cuts).alias("stratum"),
                                        bucket.alias("_bucket"))
    buckets = keyed.groupBy("stratum", "_bucket").agg(F.count("*").alias("_n"))
    by_stratum = Window.partitionBy("stratum")
    running = by_stratum.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (buckets
               .withColumn("_through", F.sum("_n").over(running))
               .withColumn("_take", exact_ceil_share(F.sum("_n").over(by_stratum), share)))
    # One row per stratum: the bucket in which the held-out count is reached,
    # and how many of its rows (in md5 order) are still needed.  It has at
    # most one row per stratum, so it is broadcast to pick out the rows of
    # the boundary buckets, which alone are ranked; the whole chain is one job.
    boundary = (buckets.where((F.col("_through") - F.col("_n") < F.col("_take"))
                              & (F.col("_through") >= F.col("_take")))
                .select("stratum", "_bucket",
                        (F.col("_take") - (F.col("_through") - F.col("_n"))).alias("_need")))
    at_cut = (keyed.join(F.broadcast(boundary), ["stratum", "_bucket"])
              .withColumn("_h", hash_order_key(seed, "user_id", "movie_id")))
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("_h", "user_id", "movie_id"))
    last = (at_cut.withColumn("_rank", rank)
            .where(F.col("_rank") == F.col("_need"))
            .select("stratum", "_h", "user_id", "movie_id").collect())
    return {"cuts": cuts,
            "by_stratum": {r["stratum"]: (r["_h"], r["user_id"], r["movie_id"]) for r in last}}


def _keys_without_train(split: DataFrame, key: str, held: str = "is_holdout") -> DataFrame:
    """Values of ``key`` that occur only on held-out rows (null is a value).

    A grouped max is combined map-side, so a movie holding a large share of
    all rows is one partial row per task.
    """
    return (split.groupBy(key).agg(F.max(~F.col(held)).alias("_has_train"))
            .where(~F.col("_has_train"))
            .select(key, F.lit(True).alias(f"_unseen_{key}")))


def _flag_unseen(split: DataFrame, keys: list[str], null_safe: tuple[str, ...] = ()) -> DataFrame:
    flagged = split
    for key in keys:
        unseen = _keys_without_train(split, key)
        if key != "user_id":  # no more than the catalogue has movies
            unseen = F.broadcast(unseen)
        if key in null_safe:
            unseen = unseen.withColumnRenamed(key, f"_k_{key}")
            flagged = (flagged.join(unseen, flagged[key].eqNullSafe(unseen[f"_k_{key}"]), "left")
                       .drop(f"_k_{key}"))
        else:
            flagged = flagged.join(unseen, key, "left")
    any_unseen = F.lit(False)
    for key in keys:
        any_unseen = any_unseen | F.coalesce(F.col(f"_unseen_{key}"), F.lit(False))
    return flagged.withColumn("_any_unseen", any_unseen).drop(*[f"_unseen_{k}" for k in keys])


def holdout_split(features: DataFrame, seed: int = 1, share: float = 0.1,
                  cuts: tuple[list[float], int] | None = None) -> DataFrame:
    """Outer split that never loses a rating: adds ``part`` ('train'/'holdout').

    A held-out row whose movie or user has no rating left outside the hold-out
    is moved back to train, so every hold-out user and movie occurs in train.
    """
    split = stratified_split(features, seed, share, cuts=cuts)
    flagged = _flag_unseen(split, ["movie_id", "user_id"])
    part = F.when(F.col("is_holdout") & ~F.col("_any_unseen"), F.lit("holdout")).otherwise(F.lit("train"))
    return flagged.withColumn("part", part).drop("_any_unseen", "is_holdout", "stratum")


def tuning_split(train: DataFrame, seed: int = 2, share: float = 0.1,
                 cuts: tuple[list[float], int] | None = None) -> DataFrame:
    """Inner split of the outer train: adds ``part`` ('train'/'test').

    Strata are recomputed on ``train``.  A held-out row is kept as 'test' only
    when its movie, user and age bucket (null matching null) each occur among
    the rows not held out; other held-out rows are dropped.
    """
    split = stratified_split(train, seed, share, cuts=cuts)
    flagged = _flag_unseen(split, ["movie_id", "user_id", "age_bucket"], null_safe=("age_bucket",))
    kept = flagged.where(~(F.col("is_holdout") & F.col("_any_unseen")))
    part = F.when(F.col("is_holdout"), F.lit("test")).otherwise(F.lit("train"))
    return kept.withColumn("part", part).drop("_any_unseen", "is_holdout", "stratum")


def first_n(df: DataFrame, n: int, keys: list[str], bins: int = 10_000) -> DataFrame:
    """The first ``n`` rows in ascending ``keys`` order, or all if there are fewer.

    The keys are whole numbers, never null and together unique.  The n-th row's
    keys are found by counting, so the result is a filter on ``df``: nothing is
    shuffled, sorted or ranked.
    """
    if n <= 0:
        return df.where(F.lit(False))
    last = _nth_keys(df.select(*keys), n, keys, bins)
    if last is None:
        return df
    upto, same = F.lit(False), F.lit(True)
    for i, (key, value) in enumerate(zip(keys, last)):
        below = F.col(key) <= value if i == len(keys) - 1 else F.col(key) < value
        upto, same = upto | (same & below), same & (F.col(key) == value)
    return df.where(upto)


def _nth_keys(rows: DataFrame, n: int, keys: list[str], bins: int) -> list[int] | None:
    """The keys of the n-th row in ``keys`` order; None if there are no more than n rows.

    Key by key, the range that holds the n-th row is cut into ``bins`` equal
    parts and the rows of each part are counted, until one value is left.  The
    driver sees one count per part.
    """
    found = []
    for key in keys:
        size, low, high = rows.agg(F.count("*"), F.min(key), F.max(key)).first()
        if not found and size <= n:
            return None
        while low < high:
            width = (high - low) // bins + 1
            part = F.call_function("div", F.col(key).cast("decimal(20,0)") - F.lit(low), F.lit(width))
            counts = (rows.where(F.col(key).between(low, high))
                      .groupBy(part.alias("part")).count().orderBy("part").collect())
            for at, count in counts:
                if n <= count:
                    break
                n -= count
            low, high = low + at * width, min(high, low + (at + 1) * width - 1)
        found.append(low)
        rows = rows.where(F.col(key) == low)  # n now counts within these
    return found


def hash_sample(df: DataFrame, n: int, seed: int | str, keys: list[str]) -> DataFrame:
    """Exactly ``n`` rows without replacement (all if fewer): those with the
    smallest md5 of ``seed:key1:key2``.  A top-k: each task keeps n rows."""
    h = hash_order_key(seed, *keys)
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")
