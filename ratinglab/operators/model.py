"""The additive model of shrunk effects.

    pred = mu + item_bias + user_bias + user_tag_bias + age_bias

Each effect is fitted once, in order, on the residual of the ones before it:
for a group of n training rows its value is ``sum(residual) / (n + lam)``, a
mean shrunk toward zero by the penalty ``lam``.  Groups are movies, users,
(user, genre tag) pairs and age buckets.  Null tags and null age buckets are
groups of their own and are matched null-safely when scoring.

A rating's several user-genre effects are combined into one term, the blend.
Three forms exist, chosen by name:

* ``"padded"`` (the final fit): ``(user_bias + S) / (k + 1)``, the tag effects
  averaged together with the user effect;
* ``"padded_with_mean"`` (the fit inside penalty tuning):
  ``(user_bias + S + S/k) / (k + 2)``, which averages the plain mean in too;
* ``"plain"``: the plain mean ``S / k``

where S and k are the sum and count of the rating's known tag effects.  When
scoring, the padded form is ``(age_bias + S) / (k + 1)`` if the age bucket
is known, ``S / k`` otherwise, and 0 with nothing known; the plain form is
``S / k`` or 0.

The model never pivots: tag effects are kept in long form at (user, tag)
grain.  To blend them, each user's effects are gathered in one map, so a rating
meets its user effect and all its tag effects in a single join by user.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import split_tags
from ratinglab.operators.features import explode_tags
from ratinglab.operators.relational import null_safe_join
from ratinglab.sources.storage import load_table, save_table

# Penalties of the final model: movie, user, user-genre and age-bucket effects.
DEFAULT_PENALTIES = {"item": 2.5, "user": 4.5, "user_tag": 15.0, "age": 20.0}

FIT_BLENDS = ("padded", "padded_with_mean", "plain")
SCORE_BLENDS = ("padded", "plain")


def shrunk_mean(df: DataFrame, keys: list[str], residual: Column, lam: float | Column,
                name: str) -> DataFrame:
    """Per group of ``keys``: n and ``sum(residual) / (n + lam)`` as ``name``.

    A plain grouped aggregate, so Spark pre-aggregates map-side and a hot key
    (one movie rated by most users) is a single partial row per task.
    """
    lam_col = lam if isinstance(lam, Column) else F.lit(float(lam))
    return (df.groupBy(*keys)
            .agg(F.count("*").alias("n"), F.sum(residual).alias("_r"))
            .select(*keys, "n", (F.col("_r") / (F.col("n") + lam_col)).alias(name)))


def age_key_join(left: DataFrame, effects: DataFrame, how: str = "left") -> DataFrame:
    """Attach age effects by bucket, null bucket matching the null group.

    The effect table has one row per five-year bucket of (rating year - release
    year); rating years are bounded by the timestamp range and release years
    by six digits, so the table is a few thousand rows at most and is
    broadcast.
    """
    return null_safe_join(left, F.broadcast(effects), ["age_bucket"], how)


def item_join(left: DataFrame, effects: DataFrame, how: str = "inner") -> DataFrame:
    """Attach item_bias by movie.

    The effect table has two numbers for each movie and is broadcast, so the
    ratings stay in their users' buckets.
    """
    return left.join(F.broadcast(effects.select("movie_id", "item_bias")), "movie_id", how)


def fit_blend(blend: str, user_bias: Column, s: Column, k: Column) -> Column:
    if blend == "padded":
        return (user_bias + s) / (k + 1)
    if blend == "padded_with_mean":
        return (user_bias + s + s / k) / (k + 2)
    if blend == "plain":
        return s / k
    raise ValueError(f"unknown blend {blend!r}; expected one of {FIT_BLENDS}")


def score_blend(blend: str, age_bias: Column, s: Column, k: Column) -> Column:
    s0 = F.coalesce(s, F.lit(0.0))
    plain = F.when(k > 0, s0 / k).otherwise(F.lit(0.0))
    if blend == "plain":
        return plain
    if blend == "padded":
        return F.when(age_bias.isNotNull(), (age_bias + s0) / (k + 1)).otherwise(plain)
    raise ValueError(f"unknown blend {blend!r}; expected one of {SCORE_BLENDS}")


def users_with_tags(user: DataFrame, user_tag: DataFrame) -> DataFrame:
    """One row per user: user_bias and ``_tags``, a map from tag to the user's tag effect.

    The map is no larger than the genre vocabulary.
    """
    maps = user_tag.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct(map_key(F.col("tag")), "tag_bias"))).alias("_tags"))
    return user.select("user_id", "user_bias").join(maps, "user_id", "left")


def map_key(tag: Column) -> Column:
    """A map key for a tag; map keys cannot be null, so a null tag gets a name no tag has."""
    return F.coalesce(F.concat(F.lit("="), tag), F.lit("null"))


def with_tag_sums(df: DataFrame) -> DataFrame:
    """Replace ``genres`` and ``_tags`` by S and k (``_s``, ``_k``) over the row's known tag effects.

    S is null where no tag is known.
    """
    keep = [c for c in df.columns if c not in ("genres", "_tags")]
    tags = F.coalesce(split_tags("genres"), F.array(F.lit(None).cast("string")))
    known = F.array_compact(F.transform(tags, lambda t: F.try_element_at("_tags", map_key(t))))
    total = F.aggregate("_known", F.lit(0.0), lambda s, x: s + x)
    return (df.select(*keep, F.coalesce(known, F.array().cast("array<double>")).alias("_known"))
            .select(*keep, F.when(F.size("_known") > 0, total).alias("_s"), F.size("_known").alias("_k")))


def global_mean(train: DataFrame) -> tuple[int, float]:
    """(row count, mean rating) of the training rows; a single small job."""
    row = train.agg(F.count("*").alias("rows"), F.avg("rating").alias("mu")).first()
    return int(row["rows"]), float(row["mu"]) if row["mu"] is not None else float("nan")


@dataclass
class BiasModel:
    """mu and the four fitted effect tables."""

    mu: float
    rows: int
    item: DataFrame        # movie_id, n, item_bias
    user: DataFrame        # user_id, n, user_bias
    user_tag: DataFrame    # user_id, tag, n, tag_bias
    age: DataFrame         # age_bucket, n, age_bias
    penalties: dict = field(default_factory=lambda: dict(DEFAULT_PENALTIES))

    # -- scoring -----------------------------------------------------------------

    def attach_biases(self, df: DataFrame) -> DataFrame:
        """Left-join item, user and age effects (null when unknown) and the user's tag effects."""
        out = item_join(df, self.item, "left")
        out = out.join(users_with_tags(self.user, self.user_tag), "user_id", "left")
        return age_key_join(out, self.age.select("age_bucket", "age_bias"))

    def tag_sums(self, df: DataFrame) -> DataFrame:
        """``df`` with S and k over each row's known tag effects in place of ``genres``."""
        users = users_with_tags(self.user, self.user_tag).drop("user_bias")
        return with_tag_sums(df.join(users, "user_id", "left"))

    def predict(self, df: DataFrame, blend: str = "padded") -> DataFrame:
        """Score rows of (user_id, movie_id, genres, age_bucket, ...).

        Adds item_bias, user_bias, user_tag_bias, age_bias (0 when unknown)
        and pred = mu + all four; pred is not clamped to the star scale.
        """
        if blend not in SCORE_BLENDS:
            raise ValueError(f"unknown blend {blend!r}; expected one of {SCORE_BLENDS}")
        out = (with_tag_sums(self.attach_biases(df))
               .withColumn("user_tag_bias", score_blend(blend, F.col("age_bias"), F.col("_s"), F.col("_k")))
               .withColumn("item_bias", F.coalesce("item_bias", F.lit(0.0)))
               .withColumn("user_bias", F.coalesce("user_bias", F.lit(0.0)))
               .withColumn("age_bias", F.coalesce("age_bias", F.lit(0.0))))
        pred = (F.lit(self.mu) + F.col("item_bias") + F.col("user_bias")
                + F.col("user_tag_bias") + F.col("age_bias"))
        return out.withColumn("pred", pred).drop("_s", "_k")

    def predict_staged(self, df: DataFrame) -> DataFrame:
        """mu alone, mu + item and mu + item + user for each row."""
        out = item_join(df, self.item, "left")
        out = out.join(self.user.select("user_id", "user_bias"), "user_id", "left")
        out = (out.withColumn("item_bias", F.coalesce("item_bias", F.lit(0.0)))
               .withColumn("user_bias", F.coalesce("user_bias", F.lit(0.0))))
        mu = F.lit(self.mu)
        return (out.withColumn("pred_mu", mu)
                .withColumn("pred_item", mu + F.col("item_bias"))
                .withColumn("pred_item_user", mu + F.col("item_bias") + F.col("user_bias")))

    # -- storage -----------------------------------------------------------------

    def long_form(self) -> DataFrame:
        """Every fitted value as (effect, movie_id, user_id, tag, age_bucket, n, bias)."""
        spark = self.item.sparkSession
        null = {"movie_id": F.lit(None).cast("long"), "user_id": F.lit(None).cast("long"),
                "tag": F.lit(None).cast("string"), "age_bucket": F.lit(None).cast("int")}

        def shape(df: DataFrame, effect: str, keys: list[str], value: str) -> DataFrame:
            cols = [F.lit(effect).alias("effect")]
            for k in ("movie_id", "user_id", "tag", "age_bucket"):
                cols.append(F.col(k) if k in keys else null[k].alias(k))
            return df.select(*cols, F.col("n").cast("long").alias("n"), F.col(value).alias("bias"))

        mu = spark.createDataFrame([(self.rows, self.mu)], "n long, bias double")
        parts = [
            mu.select(F.lit("mu").alias("effect"), *[null[k].alias(k) for k in null], "n", "bias"),
            shape(self.item, "item", ["movie_id"], "item_bias"),
            shape(self.user, "user", ["user_id"], "user_bias"),
            shape(self.user_tag, "user_tag", ["user_id", "tag"], "tag_bias"),
            shape(self.age, "age", ["age_bucket"], "age_bias"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def save_head(self, path: str) -> None:
        """Write the one-row table of mu, training rows and penalties."""
        spark = self.item.sparkSession
        pen = self.penalties
        head = spark.createDataFrame(
            [(self.mu, self.rows, pen["item"], pen["user"], pen["user_tag"], pen["age"])],
            "mu double, rows long, lam_item double, lam_user double, lam_user_tag double, lam_age double")
        save_table(head.coalesce(1), f"{path}/mu")

    def save(self, path: str) -> "BiasModel":
        """Write mu and the four tables under ``path``; return the saved model.

        ``path`` must differ from the folder the tables were read from.  mu is
        written last: where it exists, the model is complete.
        """
        saved = BiasModel(self.mu, self.rows,
                          save_table(self.item, f"{path}/item"),
                          save_table(self.user, f"{path}/user"),
                          save_table(self.user_tag, f"{path}/user_tag"),
                          save_table(self.age, f"{path}/age"),
                          dict(self.penalties))
        self.save_head(path)
        return saved

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        """Read a model saved by :meth:`save` without refitting anything."""
        head = load_table(spark, f"{path}/mu").first()
        pen = {"item": head["lam_item"], "user": head["lam_user"],
               "user_tag": head["lam_user_tag"], "age": head["lam_age"]}
        return cls(float(head["mu"]), int(head["rows"]),
                   load_table(spark, f"{path}/item", "movie_id long, n long, item_bias double"),
                   load_table(spark, f"{path}/user", "user_id long, n long, user_bias double"),
                   load_table(spark, f"{path}/user_tag", "user_id long, tag string, n long, tag_bias double"),
                   load_table(spark, f"{path}/age", "age_bucket int, n long, age_bias double"), pen)


def _stage(df: DataFrame, sink: str | None, name: str, buckets: int | None = None) -> DataFrame:
    return save_table(df, f"{sink}/{name}", buckets=buckets) if sink else df


def fit_item_user(train: DataFrame, mu: float, lam_item: float, lam_user: float,
                  sink: str | None = None, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Movie and user effects on ``train`` (user_id, movie_id, rating)."""
    mu_c = F.lit(mu)
    item = _stage(shrunk_mean(train, ["movie_id"], F.col("rating") - mu_c, lam_item, "item_bias"),
                  sink, "item")
    with_item = item_join(train, item)
    user = _stage(shrunk_mean(with_item, ["user_id"], F.col("rating") - mu_c - F.col("item_bias"),
                              lam_user, "user_bias"), sink, "user", buckets)
    return item, user


def fit_user_tag(train: DataFrame, mu: float, item: DataFrame, user: DataFrame, lam: float) -> DataFrame:
    """(user_id, tag) effects; a rating counts its full residual under each tag."""
    biased = (item_join(train, item)
              .join(user.select("user_id", "user_bias"), "user_id"))
    residual = F.col("rating") - F.lit(mu) - F.col("item_bias") - F.col("user_bias")
    tags = explode_tags(biased.withColumn("_r2", residual), ["user_id", "_r2"])
    return shrunk_mean(tags, ["user_id", "tag"], F.col("_r2"), lam, "tag_bias")


def train_blend_rows(train: DataFrame, item: DataFrame, user: DataFrame, user_tag: DataFrame,
                     blend: str) -> DataFrame:
    """Per training rating: its biases, k, S and the fit-side blend ``user_tag_bias``."""
    rows = (item_join(train.select("user_id", "movie_id", "rating", "genres", "age_bucket"), item)
            .join(users_with_tags(user, user_tag), "user_id"))
    summed = with_tag_sums(rows).withColumnsRenamed({"_s": "S", "_k": "k"})
    return summed.withColumn("user_tag_bias", fit_blend(blend, F.col("user_bias"), F.col("S"), F.col("k")))


def fit_age(blended: DataFrame, mu: float, lam: float) -> DataFrame:
    residual = (F.col("rating") - F.lit(mu) - F.col("item_bias") - F.col("user_bias")
                - F.col("user_tag_bias"))
    return shrunk_mean(blended, ["age_bucket"], residual, lam, "age_bias")


def fit(train: DataFrame, penalties: dict | None = None, blend: str = "padded",
        sink: str | None = None, mu_rows: tuple[int, float] | None = None, buckets: int | None = None) -> BiasModel:
    """Fit the four effects on ``train`` (user_id, movie_id, rating, genres, age_bucket).

    ``blend`` is the fit-side blend the age effect is fitted after.  With
    ``sink`` set, every effect table is written there and read back before the
    next stage uses it; ``buckets`` is then the number of buckets by user that
    ``train`` lies in, if any, and the users' effects are saved in as many.
    """
    pen = dict(DEFAULT_PENALTIES)
    pen.update(penalties or {})
    rows, mu = mu_rows if mu_rows is not None else global_mean(train)
    item, user = fit_item_user(train, mu, pen["item"], pen["user"], sink, buckets)
    user_tag = _stage(fit_user_tag(train, mu, item, user, pen["user_tag"]), sink, "user_tag", buckets)
    blended = train_blend_rows(train, item, user, user_tag, blend)
    age = _stage(fit_age(blended, mu, pen["age"]), sink, "age")
    return BiasModel(mu, rows, item, user, user_tag, age, pen)


def fitted_train_predictions(train: DataFrame, model: BiasModel, blend: str = "padded_with_mean") -> DataFrame:
    """In-sample predictions of the training rows with a fit-side blend."""
    blended = train_blend_rows(train, model.item, model.user, model.user_tag, blend)
    with_age = age_key_join(blended, model.age.select("age_bucket", "age_bias"))
    pred = (F.lit(model.mu) + F.col("item_bias") + F.col("user_bias") + F.col("user_tag_bias")
            + F.coalesce("age_bias", F.lit(0.0)))
    return with_age.withColumn("pred", pred)
