"""The raw rating feed: parse, quarantine, de-duplicate, append and upsert.

Feed lines are ``user_id::movie_id::rating::ts`` text delivered at least once;
a submission is identified by its parsed values, so redeliveries with other
blanks or number spellings collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.parsing import parse_rating_line_columns

SUBMISSION_KEYS = ["user_id", "movie_id", "rating", "ts"]


def parse_rating_lines(feed: DataFrame) -> DataFrame:
    """One row per feed row: seq, arrived_at, source, parsed fields and error."""
    return feed.select("seq", "arrived_at", "source", *parse_rating_line_columns(F.col("line")))


def quarantine_rating_lines(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be loaded, line untouched, with the reason."""
    error = parse_rating_line_columns(F.col("line"))[-1]
    return (feed.select("seq", "arrived_at", "source", "line", error)
            .where(F.col("error").isNotNull()))


def valid_lines(feed: DataFrame) -> DataFrame:
    """Parsed rows of the valid feed lines (seq, arrived_at, source and fields)."""
    return parse_rating_lines(feed).where(F.col("error").isNull()).drop("error")


def dedupe_submissions(valid: DataFrame) -> DataFrame:
    """One row per submission from its first delivery (smallest seq).

    ``min`` and ``min_by`` are hash aggregates combined map-side, so a line
    redelivered many times is one partial row per task.
    """
    return (valid.groupBy(*SUBMISSION_KEYS)
            .agg(F.min("seq").alias("seq"), F.min_by("arrived_at", "seq").alias("arrived_at"))
            .select("seq", "arrived_at", *SUBMISSION_KEYS))


def new_submissions(deduped: DataFrame, history: DataFrame) -> DataFrame:
    """Submissions not already in the history with all four values equal."""
    known = history.select(*SUBMISSION_KEYS)
    return deduped.join(known, SUBMISSION_KEYS, "left_anti")


def _best_candidate(candidates: DataFrame, order: list[str]) -> DataFrame:
    best = (candidates.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                "rating", "ts", "origin")).alias("_b")))
    return best.select("user_id", "movie_id", F.col("_b.rating").alias("rating"),
                       F.col("_b.ts").alias("ts"), F.col("_b.origin").alias("origin"))


def latest_lines(valid: DataFrame) -> DataFrame:
    """Per user and movie, the line with the greatest ts, then seq: user_id, movie_id, rating, ts, seq."""
    return (valid.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "seq", "rating")).alias("_b"))
            .select("user_id", "movie_id", "_b.rating", "_b.ts", "_b.seq"))


def rating_changes(current: DataFrame, valid: DataFrame) -> DataFrame:
    """What each valid line adds to the current ratings, or replaces there, in order of seq.

    A line replaces an older rating, and one of the same time if the stars
    differ.  Lines that change nothing aren't in the result.  old_rating and
    old_ts are null for an added rating.  Only ratings that the feed touches
    are looked up.
    """
    keys = ["user_id", "movie_id"]
    lines = valid.select("seq", *keys, "rating", "ts")
    first = current.join(valid.select(*keys).distinct(), keys, "left_semi").select(
        F.lit(None).cast("long").alias("seq"), *keys, "rating", "ts")
    # all rows of a window are submissions of one movie by one user
    before = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("seq")).rowsBetween(Window.unboundedPreceding, -1)
    held = lines.unionByName(first).withColumn("_old", F.max(F.struct("ts", F.coalesce("seq", F.lit(-1)), "rating")).over(before))
    new = F.col("_old").isNull() | (F.col("ts") > F.col("_old.ts")) | (
        (F.col("ts") == F.col("_old.ts")) & (F.col("rating") != F.col("_old.rating")))
    return held.where(F.col("seq").isNotNull() & new).select(
        "seq", *keys, "rating", "ts", F.col("_old.rating").alias("old_rating"), F.col("_old.ts").alias("old_ts"))


def feed_candidates(valid: DataFrame) -> DataFrame:
    """Per (user, movie): the feed line with the greatest ts, then seq."""
    rows = valid.select("user_id", "movie_id", "rating", "ts", "seq", F.lit("feed").alias("origin"))
    return _best_candidate(rows, ["ts", "seq"])


def merge_candidates(history_current: DataFrame, feed_best: DataFrame) -> DataFrame:
    """Merge one history and one feed candidate per pair: the greater ts wins,
    and on equal ts the feed line."""
    hist = history_current.select("user_id", "movie_id", "rating", "ts", F.lit(0).alias("_feed"),
                                  F.lit("history").alias("origin"))
    feed = feed_best.select("user_id", "movie_id", "rating", "ts", F.lit(1).alias("_feed"),
                            F.lit("feed").alias("origin"))
    return _best_candidate(hist.unionByName(feed), ["ts", "_feed"])


def upsert_ratings(history: DataFrame, valid: DataFrame) -> DataFrame:
    """Merge valid feed lines into the history: one current rating per pair.

    The greatest ts wins; on equal ts a feed line beats a history row, a
    larger seq a smaller one, and between history rows the greater rating.
    Each side is first reduced to one candidate per pair (the history with a
    packed-long max), so the final merge sees at most two rows per pair.
    Merging the same feed twice gives the same table.
    """
    from ratinglab.operators.cleaning import current_ratings

    return merge_candidates(current_ratings(history), feed_candidates(valid))

