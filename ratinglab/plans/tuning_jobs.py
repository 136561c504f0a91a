"""Penalty-tuning jobs on the inner split of the outer train."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import format_metric, hash_order_key, rmse
from ratinglab.operators import model as M
from ratinglab.operators.cross_validation import FoldTuner, with_folds, with_scored
from ratinglab.operators.splitting import first_n, order_column
from ratinglab.operators.splitting import tuning_split as inner_tuning_split
from ratinglab.operators.tuning import PenaltyTuner, grid_frame, single_key_sweeps
from ratinglab.plans.inputs import HOLDOUT_SHARE, INNER_SEED, MODEL_COLUMNS, SplitTables, save_split
from ratinglab.sources.storage import save_table

INNER_COLUMNS = MODEL_COLUMNS

# Size of the report's tuning subset: the first million training ratings.
TUNING_SUBSET_ROWS = 1_000_000

# Share of inner-train rows kept by the sampled sweep.
SAMPLE_SHARE = 0.25


@dataclass
class InnerSplit:
    """Saved inner split: train (Ti), test (Te) and Ti's mean rating."""

    ti: DataFrame
    te: DataFrame
    mu: float | None
    buckets: int

    def tuner(self, sink: str | None = None) -> PenaltyTuner:
        return PenaltyTuner(self.ti, self.te, sink=sink, mu=self.mu, buckets=self.buckets)


def save_inner_split(train: DataFrame, folder: str, buckets: int,
                     cuts: tuple[list[float], int] | None = None) -> InnerSplit:
    """Inner split (seed 2) of ``train``, saved.  ``cuts`` are train's rating
    quartiles and row count when already known; Ti's mean is observed while
    the split is written."""
    order = [c for c in train.columns if c == order_column(INNER_SEED)]
    inner = inner_tuning_split(train.select(*INNER_COLUMNS, *order), INNER_SEED, HOLDOUT_SHARE, cuts=cuts)
    watch = Observation("inner_train")
    observed = inner.observe(watch, F.avg(F.when(F.col("part") == "train", F.col("rating"))).alias("mu"))
    saved = save_table(observed, f"{folder}/inner_split", partition_by=["part"], buckets=buckets)
    ti_mu = watch.get["mu"]
    return InnerSplit(saved.where(F.col("part") == "train"), saved.where(F.col("part") == "test"),
                      float(ti_mu) if ti_mu is not None else None, buckets)


def _inner(spark: SparkSession, data_dir: str) -> tuple[SplitTables, InnerSplit]:
    split = save_split(spark, data_dir, columns=INNER_COLUMNS, inner_order=True)
    return split, save_inner_split(split.train, split.folder, split.buckets, split.train_quartiles)


def _curve_frame(tuner: PenaltyTuner, stage: str) -> DataFrame:
    return tuner.curves_frame().where(F.col("stage") == stage).select("lam", "rows", "rmse")


def tune_item_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty curve of the movie effect on the inner test rows."""
    split, inner = _inner(spark, data_dir)
    tuner = inner.tuner(sink=f"{split.folder}/tuning")
    tuner.item_curve()
    return _curve_frame(tuner, "item")


def tune_user_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty curve of the user effect, movie effect at its best penalty."""
    split, inner = _inner(spark, data_dir)
    tuner = inner.tuner(sink=f"{split.folder}/tuning")
    tuner.item_curve()
    tuner.user_curve()
    return _curve_frame(tuner, "user")


def tune_user_tag_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty curve of the user-genre effect, scored per (rating, tag) row."""
    split, inner = _inner(spark, data_dir)
    tuner = inner.tuner(sink=f"{split.folder}/tuning")
    tuner.item_curve()
    tuner.user_curve()
    tuner.user_tag_curve()
    return _curve_frame(tuner, "user_tag")


def tune_age_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty curve of the age-bucket effect, scoring the full model."""
    split, inner = _inner(spark, data_dir)
    tuner = inner.tuner(sink=f"{split.folder}/tuning")
    tuner.run()
    return _curve_frame(tuner, "age")


def _tuned(spark: SparkSession, data_dir: str) -> tuple[SplitTables, PenaltyTuner]:
    split, inner = _inner(spark, data_dir)
    tuner = inner.tuner(sink=f"{split.folder}/tuning")
    tuner.run()
    save_table(tuner.curves_frame(), f"{split.folder}/tuning/curves")
    return split, tuner


def tune_all_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy stage-by-stage search; all four curves with the best marked.

    The curves and the chosen penalties are written under the run folder.
    """
    split, tuner = _tuned(spark, data_dir)
    pen = tuner.penalties()
    chosen = spark.createDataFrame([(s, pen[s]) for s in pen], "stage string, lam double")
    save_table(chosen, f"{split.folder}/tuning/penalties")
    return spark.read.parquet(f"{split.folder}/tuning/curves")


def cross_validate_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greedy search by ten-fold cross-validation over every training rating; all curves with the best marked.

    The chosen penalties are written under the run folder.
    """
    split = save_split(spark, data_dir, columns=INNER_COLUMNS)
    folder = f"{split.folder}/cross_validation"
    dealt = with_folds(split.train.select(*INNER_COLUMNS), INNER_SEED, cuts=split.train_quartiles)
    dealt = save_table(dealt.repartition(split.buckets, "user_id"), f"{folder}/folds", buckets=split.buckets)
    rows = save_table(with_scored(dealt), f"{folder}/rows", buckets=split.buckets)
    tuner = FoldTuner(rows, folder, buckets=split.buckets)
    chosen = spark.createDataFrame(list(tuner.run().items()), "stage string, lam double")
    save_table(chosen, f"{folder}/penalties")
    return tuner.curves_frame()


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best penalty of each tuned stage with its rmse."""
    _, tuner = _tuned(spark, data_dir)
    return tuner.curves_frame().where("is_best").select("stage", "lam", "rmse")


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart labels 'Best RMSE: <rmse to 6 decimals>' per stage."""
    best = best_penalty(spark, data_dir)
    return best.select("stage", format_metric("Best RMSE: ", F.col("rmse"), 6).alias("label"))


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit on inner train, report train and test RMSE; save ten large errors."""
    split, inner = _inner(spark, data_dir)
    tuner = inner.tuner(sink=f"{split.folder}/tuning")
    pen = tuner.run()
    save_table(tuner.curves_frame(), f"{split.folder}/tuning/curves")
    model = M.fit(inner.ti, pen, blend="padded_with_mean", sink=f"{split.folder}/tuning/model", buckets=split.buckets)
    train_pred = M.fitted_train_predictions(inner.ti, model, "padded_with_mean")
    test_pred = save_table(model.predict(inner.te.drop("part")), f"{split.folder}/tuning/test_predictions")
    err = F.col("rating") - F.col("pred")
    large = (test_pred.where(F.abs(err) > 1).orderBy("user_id", "movie_id").limit(10)
             .select("user_id", "movie_id", "rating", "pred", err.alias("error")))
    save_table(large, f"{split.folder}/tuning/large_errors")
    train_err = train_pred.agg(rmse("rating", "pred").alias("train_rmse"))
    test_err = test_pred.agg(rmse("rating", "pred").alias("test_rmse"))
    lams = spark.createDataFrame([(pen["item"], pen["user"], pen["user_tag"], pen["age"])],
                                 "lam_item double, lam_user double, lam_user_tag double, lam_age double")
    return lams.crossJoin(train_err).crossJoin(test_err)


def tune_and_refit(spark: SparkSession, data_dir: str,
                   subset_rows: int = TUNING_SUBSET_ROWS) -> DataFrame:
    """Tune on the first ``subset_rows`` training ratings, refit on all of
    train with the chosen penalties and score the outer hold-out."""
    split = save_split(spark, data_dir, columns=INNER_COLUMNS)
    subset = save_table(first_n(split.train.drop("part"), subset_rows, ["user_id", "movie_id"]),
                        f"{split.folder}/tuning/subset", buckets=split.buckets)
    inner = save_inner_split(subset, f"{split.folder}/tuning", split.buckets)
    tuner = inner.tuner(sink=f"{split.folder}/tuning")
    pen = tuner.run()
    save_table(tuner.curves_frame(), f"{split.folder}/tuning/curves")
    model = M.fit(split.train, pen, "padded", sink=f"{split.folder}/refit", mu_rows=split.train_mean,
                  buckets=split.buckets)
    model.save_head(f"{split.folder}/refit")
    holdout = split.holdout.select("user_id", "movie_id", "rating", "genres", "age_bucket")
    preds = save_table(model.predict(holdout), f"{split.folder}/refit_predictions")
    lams = spark.createDataFrame([(pen["item"], pen["user"], pen["user_tag"], pen["age"])],
                                 "lam_item double, lam_user double, lam_user_tag double, lam_age double")
    sizes = subset.agg(F.count("*").alias("subset_rows"))
    return lams.crossJoin(sizes).crossJoin(preds.agg(rmse("rating", "pred").alias("rmse")))


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves of the movie, user and age-bucket mean effects, one job."""
    _, inner = _inner(spark, data_dir)
    mu = inner.mu if inner.mu is not None else M.global_mean(inner.ti)[1]
    return single_key_sweeps(inner.ti, inner.te, mu, grid_frame(spark))


def sampled_penalty_sweep(spark: SparkSession, data_dir: str,
                          share: float = SAMPLE_SHARE, seed: int = 7) -> DataFrame:
    """Approximate tuning curves from a reproducible sample of inner-train rows.

    Rows are kept when the md5 of ``seed:user_id:movie_id`` falls in the first
    ``share`` of the hash range, a Bernoulli sample that needs no shuffle.  The
    greedy four-stage search then runs on the sample against the full inner
    test rows whose groups the sample still covers.  A share of 1 is every row,
    and none is hashed.  Columns: stage, lam, rows, rmse, is_best, sample_share.
    """
    split, inner = _inner(spark, data_dir)
    if share >= 1:
        tuner = inner.tuner(sink=f"{split.folder}/sampled_tuning")
        tuner.run()
        return tuner.curves_frame().withColumn("sample_share", F.lit(float(share)))
    prefix = F.conv(F.substring(hash_order_key(seed, "user_id", "movie_id"), 1, 8), 16, 10).cast("long")
    sample = inner.ti.where(prefix < F.lit(int(round(share * 16 ** 8))))
    tuner = PenaltyTuner(sample, inner.te, sink=f"{split.folder}/sampled_tuning", buckets=split.buckets)
    tuner.run()
    return tuner.curves_frame().withColumn("sample_share", F.lit(float(share)))


def sampled_penalty_sweep_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled sweep with every inner-train row in its sample.

    These are the exact curves, to judge how far a smaller share strays.
    """
    return sampled_penalty_sweep(spark, data_dir, share=1.0).select("stage", "lam", "rows", "rmse")
