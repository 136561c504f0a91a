"""Jobs of the fixed-penalty model: fit, score and evaluate."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import hash_order_key, rmse, split_tags
from ratinglab.functions.columns import round_half_star as half_star
from ratinglab.operators import model as M
from ratinglab.operators.features import explode_tags, rating_features
from ratinglab.operators.relational import natural_join, row_mean
from ratinglab.operators.splitting import collect_cuts, first_n, stratum_expr
from ratinglab.plans.inputs import MODEL_COLUMNS, SplitTables, save_current_by_user, save_split
from ratinglab.sources.storage import job_dir, list_files, save_table, table_exists
from ratinglab.sources.tables import read_movies, table_path

PREDICTION_COLUMNS = ["user_id", "movie_id", "rating", "item_bias", "user_bias",
                      "user_tag_bias", "age_bias", "pred"]


SPLIT_SCHEMA = ("user_id long, movie_id long, rating double, ts long, title string, genres string, "
                "release_year int, rating_year int, age_bucket int, part string")

# Most columns that a wide table of genre tags may have.
MAX_TAG_COLUMNS = 1000


def _split(spark: SparkSession, data_dir: str) -> SplitTables:
    return save_split(spark, data_dir)


def fitted_model(spark: SparkSession, data_dir: str, penalties: dict | None = None,
                 blend: str = "padded") -> tuple[SplitTables, M.BiasModel]:
    """Save the split, fit the model on its train rows and save the model."""
    split = save_split(spark, data_dir, columns=[*MODEL_COLUMNS, "rating_year"])
    folder = f"{split.folder}/model"
    model = M.fit(split.train, penalties, blend, sink=folder, mu_rows=split.train_mean, buckets=split.buckets)
    model.save_head(folder)
    return split, model


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training row count and mean training rating (mu)."""
    split = _split(spark, data_dir)
    rows, mu = split.train_mean or M.global_mean(split.train)
    return spark.createDataFrame([(rows, mu)], "rows long, mu double")


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: n and item_bias = sum(rating - mu) / (n + 2.5) over train."""
    split = _split(spark, data_dir)
    rows, mu = split.train_mean or M.global_mean(split.train)
    item, _ = M.fit_item_user(split.train, mu, M.DEFAULT_PENALTIES["item"], 0.0)
    return item


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: n and user_bias on the item residual, penalty 4.5."""
    split = _split(spark, data_dir)
    rows, mu = split.train_mean or M.global_mean(split.train)
    pen = M.DEFAULT_PENALTIES
    _, user = M.fit_item_user(split.train, mu, pen["item"], pen["user"], sink=f"{split.folder}/fit", buckets=split.buckets)
    return user


def _tag_stage(spark: SparkSession, data_dir: str) -> tuple[SplitTables, DataFrame, DataFrame, DataFrame]:
    """The split, and its saved item and user effects with the user-tag effects fitted on them."""
    split = _split(spark, data_dir)
    rows, mu = split.train_mean or M.global_mean(split.train)
    pen = M.DEFAULT_PENALTIES
    item, user = M.fit_item_user(split.train, mu, pen["item"], pen["user"], sink=f"{split.folder}/fit", buckets=split.buckets)
    return split, item, user, M.fit_user_tag(split.train, mu, item, user, pen["user_tag"])


def user_tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, tag): n tag rows and tag_bias, penalty 15; null tag is a group."""
    return _tag_stage(spark, data_dir)[-1]


def user_tag_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training rating: k, the padded blend and the plain-mean blend."""
    split, item, user, user_tag = _tag_stage(spark, data_dir)
    user_tag = save_table(user_tag, f"{split.folder}/fit/user_tag", buckets=split.buckets)
    blended = M.train_blend_rows(split.train, item, user, user_tag, "padded")
    return blended.select("user_id", "movie_id", "k", "user_tag_bias",
                          (F.col("S") / F.col("k")).alias("user_tag_bias_clean"))


def age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age bucket (null included): n and age_bias, penalty 20."""
    split = _split(spark, data_dir)
    model = M.fit(split.train, sink=f"{split.folder}/model", mu_rows=split.train_mean, buckets=split.buckets)
    return model.age


def fit_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit job: split, fit the four effects, write every table; long form out."""
    _, model = fitted_model(spark, data_dir)
    return model.long_form()


def _holdout_input(split: SplitTables) -> DataFrame:
    return split.holdout.select("user_id", "movie_id", "rating", "genres", "age_bucket")


def _with_titles(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(read_movies(spark, data_dir).select("movie_id", "title")), "movie_id", "left")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hold-out rating scored by the full four-effect model."""
    split, model = fitted_model(spark, data_dir)
    return model.predict(_holdout_input(split)).select(*PREDICTION_COLUMNS)


def predict_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions from mu, mu + item and mu + item + user."""
    split = _split(spark, data_dir)
    rows, mu = split.train_mean or M.global_mean(split.train)
    pen = M.DEFAULT_PENALTIES
    item, user = M.fit_item_user(split.train, mu, pen["item"], pen["user"], sink=f"{split.folder}/fit", buckets=split.buckets)
    staged = M.BiasModel(mu, rows, item, user, None, None).predict_staged(
        split.holdout.select("user_id", "movie_id", "rating"))
    return staged.select("user_id", "movie_id", "rating", "item_bias", "user_bias",
                         "pred_mu", "pred_item", "pred_item_user")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship validation: split, fit (2.5, 4.5, 15, 20), score, RMSE by stage.

    The staged predictions are sums of the full prediction's parts, so all four
    errors come from one pass over the saved hold-out predictions.
    """
    split, model = fitted_model(spark, data_dir)
    preds = save_table(model.predict(_holdout_input(split)), f"{split.folder}/predictions")
    mu = F.lit(model.mu)
    return preds.agg(
        F.lit(model.rows).cast("long").alias("train_rows"),
        F.count("*").alias("holdout_rows"),
        mu.alias("mu"),
        rmse("rating", mu).alias("rmse_mu"),
        rmse("rating", mu + F.col("item_bias")).alias("rmse_item"),
        rmse("rating", mu + F.col("item_bias") + F.col("user_bias")).alias("rmse_item_user"),
        rmse("rating", "pred").alias("rmse"),
    )


def holdout_rmse_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error per rating quartile: where in the star scale the model misses.

    The strata are those of the split (quartiles of all featured ratings).
    One row per stratum: stratum, lower and upper cut, rows, rmse of the full
    model and of mu + item + user.
    """
    split, model = fitted_model(spark, data_dir)
    cuts, _ = collect_cuts(split.all_rows)
    preds = model.predict(_holdout_input(split)).withColumn("stratum", stratum_expr(F.col("rating"), cuts))
    bounds = (list(zip(cuts[:-1], cuts[1:])) if len(cuts) > 1 else [(cuts[0], cuts[0])]) if cuts else []
    bounds_df = spark.createDataFrame([(i + 1, lo, hi) for i, (lo, hi) in enumerate(bounds)],
                                      "stratum int, lower double, upper double")
    mu = F.lit(model.mu)
    per = preds.groupBy("stratum").agg(
        F.count("*").alias("rows"), rmse("rating", "pred").alias("rmse"),
        rmse("rating", mu + F.col("item_bias") + F.col("user_bias")).alias("rmse_item_user"))
    return (F.broadcast(bounds_df).join(per, "stratum")
            .select("stratum", "lower", "upper", "rows", "rmse", "rmse_item_user"))


def train_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE with the tuning fit's blend (user_bias + S + S/k)/(k + 2)."""
    split = _split(spark, data_dir)
    model = M.fit(split.train, blend="padded_with_mean", sink=f"{split.folder}/model",
                  mu_rows=split.train_mean, buckets=split.buckets)
    preds = M.fitted_train_predictions(split.train, model, "padded_with_mean")
    return preds.agg(F.count("*").alias("rows"), rmse("rating", "pred").alias("rmse"))


def model_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save, then score the hold-out in a new session from the saved copy."""
    split, model = fitted_model(spark, data_dir)
    later = spark.newSession()
    restored = M.BiasModel.load(later, f"{split.folder}/model")
    holdout = (later.read.schema(split.all_rows.schema).parquet(f"{split.folder}/split").where(F.col("part") == "holdout")
               .select("user_id", "movie_id", "rating", "genres", "age_bucket"))
    return restored.predict(holdout).select(*PREDICTION_COLUMNS)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error in real use: each year's ratings predicted by a model of all earlier years.

    One row per year but the first.  Ratings of new users, movies and age
    buckets count too.  The years are fitted one after the other, each as a
    distributed fit that reads only the years it needs.
    """
    folder = job_dir(spark, "yearly_backtest", data_dir, fresh=True)
    columns = ["user_id", "movie_id", "rating", "genres", "age_bucket", "rating_year"]
    current, buckets, _ = save_current_by_user(spark, data_dir, folder)
    rows = save_table(rating_features(current, read_movies(spark, data_dir)).select(*columns), f"{folder}/features",
                      partition_by=["rating_year"], buckets=buckets)
    # a user is new in the year of their first rating
    per_user = (rows.groupBy("user_id", "rating_year").count()
                .groupBy("user_id").agg(F.min(F.struct("rating_year", "count")).alias("_first")))
    new = per_user.groupBy("_first.rating_year").agg(F.sum("_first.count").alias("new_user_rows"))
    years = [r["rating_year"] for r in rows.select("rating_year").distinct().orderBy("rating_year").collect()]
    errors = spark.createDataFrame([], "rating_year int, train_rows long, scored_rows long, rmse_mu double, rmse double")
    for year in years[1:]:
        model = M.fit(rows.where(F.col("rating_year") < year), sink=f"{folder}/model-{year}", buckets=buckets)
        scored = model.predict(rows.where(F.col("rating_year") == year))
        error = scored.agg(F.lit(year).alias("rating_year"), F.lit(model.rows).cast("long").alias("train_rows"),
                           F.count("*").alias("scored_rows"), rmse("rating", F.lit(model.mu)).alias("rmse_mu"),
                           rmse("rating", "pred").alias("rmse"))
        errors = errors.unionByName(save_table(error, f"{folder}/error-{year}"))
    return (errors.join(new, "rating_year", "left")
            .select("rating_year", "train_rows", "scored_rows",
                    F.coalesce("new_user_rows", F.lit(0)).alias("new_user_rows"), "rmse_mu", "rmse"))


def round_half_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions rounded to the nearest half star, ties to even."""
    preds = predict_holdout(spark, data_dir)
    return preds.select("user_id", "movie_id", "pred", half_star("pred").alias("pred_half"))


def mean_tag_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hold-out rating: plain mean of the user's known genre effects."""
    split, model = fitted_model(spark, data_dir)
    sums = model.tag_sums(split.holdout.select("user_id", "movie_id", "genres"))
    return sums.select("user_id", "movie_id", F.col("_k").alias("k"),
                       F.when(F.col("_k") > 0, F.col("_s") / F.col("_k")).alias("mean_tag_bias"))


def _column_names(tags: list[str | None]) -> dict[str | None, str]:
    """A column name for each genre tag; no two are equal, even ignoring case.

    A tag is named by its text.  If that could clash, with another tag in
    other letters or a name used otherwise, its UTF-8 bytes follow in hex.
    """
    lower = Counter(t.lower() for t in tags if t)
    taken = {"(null)", "(empty)", "user_id", "movie_id"}
    clash = lambda t: "#" in t or lower[t.lower()] > 1 or t.lower() in taken
    return {t: "(null)" if t is None else "(empty)" if t == "" else f"{t}#{t.encode().hex()}" if clash(t) else t
            for t in tags}


def _genre_tags(user_tag: DataFrame) -> list[str | None]:
    """The genre vocabulary; fails beyond ``MAX_TAG_COLUMNS`` different tags."""
    tags = [r["tag"] for r in user_tag.select("tag").distinct().limit(MAX_TAG_COLUMNS + 1).collect()]
    if len(tags) > MAX_TAG_COLUMNS:
        raise ValueError(f"over {MAX_TAG_COLUMNS} genre tags are too many for a column each")
    return sorted(tags, key=lambda t: (t is not None, t or ""))


def user_genre_effects_wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column that holds each genre tag in :func:`user_genre_wide`."""
    tags = explode_tags(_split(spark, data_dir).train, [])
    return spark.createDataFrame(list(_column_names(_genre_tags(tags)).items()), "tag string, column_name string")


def user_genre_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per genre tag with each training rating's user-genre effect.

    A cell is empty where the rating lacks that tag.  Columns are ``user_id``,
    ``movie_id``, one per tag and ``row_mean``, the mean of the row's filled
    cells: the wide route to the plain blend.  Without ratings there are no tag
    columns.  A vocabulary of over a thousand tags is refused; the effects of
    such a one are read in long form.
    """
    split, model = fitted_model(spark, data_dir)
    names = _column_names(_genre_tags(model.user_tag))
    if not names:
        return spark.createDataFrame([], "user_id long, movie_id long, row_mean double")
    rows = (split.train.select("user_id", "movie_id", F.coalesce(split_tags("genres"), F.array(F.lit(None).cast("string"))).alias("_own"))
            .join(M.users_with_tags(model.user, model.user_tag), "user_id"))
    own = F.transform("_own", M.map_key)
    cells = [F.when(F.array_contains("_own", key), F.try_element_at("_tags", key)).alias(f"_{i}")
             for i, key in enumerate(M.map_key(F.lit(t).cast("string")) for t in names)]
    wide = rows.withColumn("_own", own).select("user_id", "movie_id", *cells)
    mean = row_mean(*[f"_{i}" for i in range(len(names))])
    # a tag may itself be called row_mean
    last = "row_mean" if "row_mean" not in {n.lower() for n in names.values()} else "row_mean#"
    return wide.select("user_id", "movie_id", *[F.col(f"_{i}").alias(n) for i, n in enumerate(names.values())],
                       mean.alias(last))


def natural_join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + item + user for every training rating, joined on all columns the tables share."""
    split, model = fitted_model(spark, data_dir)
    items, users = model.item.select("movie_id", "item_bias"), model.user.select("user_id", "user_bias")
    train = split.train.select("user_id", "movie_id").join(F.broadcast(items), "movie_id").join(users, "user_id")
    joined = natural_join(natural_join(train, F.broadcast(items)), users)
    return _with_titles(spark, data_dir, joined).select(
        "user_id", "movie_id", "title", "item_bias", "user_bias", F.lit(model.mu).alias("mu"),
        (F.lit(model.mu) + F.col("item_bias") + F.col("user_bias")).alias("predicted_rating"))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty hold-out ratings with half-star predictions, picked by md5 order."""
    split, model = fitted_model(spark, data_dir)
    picked = (_holdout_input(split)
              .orderBy(hash_order_key("sample", "user_id", "movie_id"), "user_id", "movie_id").limit(20))
    return _with_titles(spark, data_dir, model.predict(picked)).select(
        "user_id", "movie_id", "title", "rating", half_star("pred").alias("pred_half"))


def large_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten hold-out ratings in (user_id, movie_id) order missed by
    more than one star (an error of exactly one is not large)."""
    preds = predict_holdout(spark, data_dir)
    err = F.col("rating") - F.col("pred")
    return (preds.where(F.abs(err) > 1).orderBy("user_id", "movie_id").limit(10)
            .select("user_id", "movie_id", "rating", "pred", err.alias("error")))


def top_movies_shrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 movies by shrunk movie effect (penalty 2.5), ties to smaller id."""
    effects = item_effects(spark, data_dir)
    top = effects.orderBy(F.desc("item_bias"), "movie_id").limit(20)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("item_bias"), "movie_id")).cast("int"))
    titles = read_movies(spark, data_dir).select("movie_id", "title")
    return (ranked.join(titles, "movie_id", "left")
            .select("rank", "movie_id", "title", "n", "item_bias"))


def first_n_ratings(spark: SparkSession, data_dir: str, n: int = 1_000_000) -> DataFrame:
    """The first n outer-train ratings in (user_id, movie_id) order."""
    split = _split(spark, data_dir)
    cols = ["user_id", "movie_id", "rating", "ts", "genres", "age_bucket"]
    return first_n(split.train.select(*cols), n, ["user_id", "movie_id"])


def snapshot_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved outer split with features, restored instead of rebuilt when present.

    The snapshot lives in a folder named after the input files; a run that
    finds a completed snapshot returns it without touching ratings or movies.
    """
    folder = job_dir(spark, "snapshot_splits", data_dir,
                     *[list_files(spark, table_path(data_dir, t)) for t in ("ratings", "movies")])
    path = f"{folder}/split"
    if not table_exists(spark, path):
        save_split(spark, data_dir, folder, titles=True)
    return spark.read.schema(SPLIT_SCHEMA).parquet(path)
