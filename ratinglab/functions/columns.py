"""Scalar column expressions shared by the operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: ratings are 0.5 to 5.0 in half steps; anything else is dirt.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Epoch seconds are valid strictly between 0 and this bound; larger values are
# timestamps written in milliseconds.
TS_UPPER_BOUND = 10_000_000_000

SECONDS_PER_DAY = 86_400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_half_star(rating: Column | str) -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0 (null when null)."""
    return col(rating).isin(HALF_STARS)


def is_valid_ts(ts: Column | str) -> Column:
    """True when ``ts`` looks like epoch seconds: 0 < ts < 10^10."""
    t = col(ts)
    return t.isNotNull() & (t > 0) & (t < F.lit(TS_UPPER_BOUND))


def is_usable_rating(rating: Column | str = "rating", ts: Column | str = "ts") -> Column:
    """A history row can be modelled: on the star scale with a sane timestamp."""
    return F.coalesce(is_half_star(rating), F.lit(False)) & is_valid_ts(ts)


def release_year(title: Column | str = "title") -> Column:
    """First run of ASCII digits in the last six characters of the title.

    Titles normally end in ``(YYYY)``; a title shorter than six characters is
    searched whole, and a title without digits there gives null.  The number is
    taken as written, so ``Harbor 42`` gives 42.
    """
    tail = F.substring(col(title), -6, 6)
    return F.regexp_substr(tail, F.lit("[0-9]+")).try_cast("int")


def rating_year(ts: Column | str = "ts") -> Column:
    """UTC calendar year of epoch seconds, independent of the session time zone."""
    days = F.floor(col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))


def age_bucket(rating_year_col: Column | str = "rating_year",
               release_year_col: Column | str = "release_year") -> Column:
    """Years from release to rating, rounded to the nearest five (may be negative).

    A whole number is never halfway between two multiples of five, so adding two
    and rounding down gives the nearest one.
    """
    raised = col(rating_year_col) - col(release_year_col) + 2
    return (raised - F.pmod(raised, F.lit(5))).cast("int")


def round_half_star(pred: Column | str = "pred") -> Column:
    """Prediction on the star scale: nearest half star, exact halves to even."""
    return F.bround(col(pred) / F.lit(0.5), 0) * F.lit(0.5)


def truncate_title(title: Column | str = "title", width: int = 25) -> Column:
    """First ``width`` code points of the title (blanks kept)."""
    return F.substring(col(title), 1, width)


def hash_order_key(seed: int | str, *ids: Column | str) -> Column:
    """Lower-case hex md5 of ``seed:id1:id2...`` with ids in decimal.

    Ordering rows by this key gives a reproducible pseudo-random order that
    does not depend on partitioning, row order or the engine computing it.
    """
    parts = [F.lit(str(seed))] + [col(i).cast("string") for i in ids]
    return F.md5(F.concat_ws(":", *parts))


def exact_ceil_share(n: Column | str, share: float) -> Column:
    """ceil(n * share) computed in decimal, so 30 * 0.1 is exactly 3."""
    p = Decimal(str(share))
    return F.ceil(col(n).cast("decimal(20,0)") * F.lit(p)).cast("long")


def split_tags(genres: Column | str = "genres") -> Column:
    """Genres cut at every ``|``, pieces kept exactly; null stays null."""
    return F.split(col(genres), r"\|", -1)


def plain_decimal(x: Column, digits: int) -> Column:
    """``x`` rounded half-to-even to ``digits`` places, as plain text without
    trailing zeros (0.8649 rather than 0.864900)."""
    text = F.bround(x.cast("decimal(38,18)"), digits).cast(f"decimal(38,{digits})").cast("string")
    stripped = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", "")


def format_metric(label: str, x: Column, digits: int = 6) -> Column:
    """Chart label: ``label`` followed by the rounded value."""
    return F.concat(F.lit(label), plain_decimal(x, digits))


def rmse(rating: Column | str = "rating", pred: Column | str = "pred") -> Column:
    """Root mean squared error aggregate."""
    err = col(rating) - col(pred)
    return F.sqrt(F.avg(err * err))
