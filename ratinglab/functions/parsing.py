"""Parsers for raw ``::`` lines, written as column expressions.

Rating lines are ``user_id::movie_id::rating::ts``.  Movie lines are
``movie_id::title::genres`` and are cut at the first two separators only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import is_half_star, is_valid_ts

# Characters removed from both ends of every rating-line field.
FIELD_PAD = " \t\r"

DIGITS = r"^[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Reasons a feed line is rejected, in the order they are checked.
RATING_LINE_ERRORS = ["empty", "field_count", "bad_number", "rating_range", "ts_range"]


def _field_texts(line: Column) -> list[Column]:
    return [F.btrim(F.split_part(line, F.lit("::"), F.lit(i + 1)), F.lit(FIELD_PAD)) for i in range(4)]


def _field_numbers(texts: list[Column]) -> list[Column]:
    return [text.try_cast(kind) for text, kind in zip(texts, ("long", "long", "double", "long"))]


def _rating_line_error(line: Column, texts: list[Column], numbers: list[Column]) -> Column:
    separators = F.length(line) - F.length(F.replace(line, F.lit("::")))  # two characters each
    user_txt, movie_txt, rating_txt, ts_txt = texts
    user_id, movie_id, rating, ts = numbers
    numbers_ok = (user_txt.rlike(DIGITS) & movie_txt.rlike(DIGITS) & ts_txt.rlike(DIGITS)
                  & rating_txt.rlike(DECIMAL_TEXT) & user_id.isNotNull() & movie_id.isNotNull()
                  & rating.isNotNull())
    return (F.when(F.btrim(line, F.lit(FIELD_PAD)) == "", F.lit("empty"))
            .when(separators != 6, F.lit("field_count"))
            .when(~numbers_ok, F.lit("bad_number"))
            .when(~is_half_star(rating), F.lit("rating_range"))
            .when(~is_valid_ts(ts), F.lit("ts_range")))


def parse_rating_line_columns(line: Column) -> list[Column]:
    """Columns user_id, movie_id, rating, ts and error for a raw rating line.

    error is null for a valid line, else the first failing check of
    :data:`RATING_LINE_ERRORS`; the four parsed fields are null on error.
    Only ASCII digits count as digits and a tab is not a separator.
    """
    texts = _field_texts(line)
    user_id, movie_id, rating, ts = _field_numbers(texts)
    error = _rating_line_error(line, texts, [user_id, movie_id, rating, ts])
    ok = error.isNull()
    return [
        F.when(ok, user_id).alias("user_id"),
        F.when(ok, movie_id).alias("movie_id"),
        F.when(ok, rating).alias("rating"),
        F.when(ok, ts).alias("ts"),
        error.alias("error"),
    ]


def checked_rating_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (column ``line``) with the columns of :func:`parse_rating_line_columns`.

    Each line is cut and each field converted once, however the result is
    filtered: a filter on ``error`` is not moved below the explode, where it
    would parse every line again for each use of a field.
    """
    texts, numbers = [f"_text{i}" for i in range(4)], ["user_id", "movie_id", "rating", "ts"]
    cut = lines.select("line", *[c.alias(n) for c, n in zip(_field_texts(F.col("line")), texts)])
    typed = cut.select("*", *[c.alias(n) for c, n in zip(_field_numbers([F.col(t) for t in texts]), numbers)])
    error = _rating_line_error(F.col("line"), [F.col(t) for t in texts], [F.col(n) for n in numbers])
    checked = typed.select("line", *numbers, error.alias("_error"))
    return (checked.select("line", *numbers, F.explode(F.array("_error")).alias("error"))
            .select("line", *[F.when(F.col("error").isNull(), F.col(n)).alias(n) for n in numbers], "error"))


def parse_movie_line_columns(line: Column) -> list[Column]:
    """Columns movie_id, title, genres and error for a raw catalogue line.

    A trailing carriage return is dropped, then the line is cut at its first
    two ``::``; further separators stay inside genres and missing fields are
    ''.  The id loses surrounding blanks and must be ASCII digits; title and
    genres are otherwise kept exactly.  error is 'empty' or 'bad_id'.
    """
    text = F.regexp_replace(line, r"\r\z", "")
    fields = F.split(text, "::", 3)
    id_txt = F.btrim(F.get(fields, 0), F.lit(" "))
    title = F.coalesce(F.get(fields, 1), F.lit(""))
    genres = F.coalesce(F.get(fields, 2), F.lit(""))
    movie_id = F.when(id_txt.rlike(DIGITS), id_txt.try_cast("long"))
    error = (F.when(text == "", F.lit("empty"))
             .when(movie_id.isNull(), F.lit("bad_id")))
    ok = error.isNull()
    return [
        F.when(ok, movie_id).alias("movie_id"),
        F.when(ok, title).alias("title"),
        F.when(ok, genres).alias("genres"),
        error.alias("error"),
    ]
