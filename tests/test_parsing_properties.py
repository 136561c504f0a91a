"""The feed-line parser agrees with a plain Python reading of the same rules
on random lines made from digits, separators, blanks and stray characters."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratinglab.functions.parsing import checked_rating_lines, parse_rating_line_columns

HALF_STARS = {x / 2 for x in range(1, 11)}
PAD = " \t\r"


def parse(line: str):
    if line.strip(PAD) == "":
        return "empty", None
    fields = [f.strip(PAD) for f in line.split("::")]
    if len(fields) != 4:
        return "field_count", None
    u, m, r, t = fields
    digits = re.compile(r"[0-9]+")
    if not (digits.fullmatch(u) and digits.fullmatch(m) and digits.fullmatch(t)
            and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", r)):
        return "bad_number", None
    if int(u) >= 2 ** 63 or int(m) >= 2 ** 63:
        return "bad_number", None
    rating = float(r)
    if rating not in HALF_STARS:
        return "rating_range", None
    ts = int(t)
    if not 0 < ts < 10_000_000_000:
        return "ts_range", None
    return None, (int(u), int(m), rating, ts)


# Made-up feed lines: fragments that pass or break each rule.
FRAGMENTS = ["1", "42", "007", "3.5", "4", "4.0", "-1", "5.5", "1483228800", "1483228800000", "0",
             "::", ":", " ", "\t", "\r", "x", "４", ".", "-", "n/a"]

lines = st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=9).map("".join),
                 min_size=50, max_size=200)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(lines)
def test_parser_matches_plain_reading(spark, batch):
    well_formed = [f"{u}::{m}::{r}::{t}" for u, m, r, t in
                   [("1", "2", "3.5", "1483228800"), (" 7 ", "8", "4", "1483228800\r")]]
    batch = batch + well_formed
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i long, line string")
    got = {r["i"]: r for r in df.select("i", *parse_rating_line_columns(F.col("line"))).collect()}
    for i, line in enumerate(batch):
        error, values = parse(line)
        row = got[i]
        assert row["error"] == error, (line, row)
        if values is not None:
            assert (row["user_id"], row["movie_id"], row["rating"], row["ts"]) == values, line


def test_checked_lines_are_cut_once_however_filtered(spark):
    # Made-up lines, good and broken.
    batch = ["1::2::3.5::1483228800", " 7 ::8::4::1483228800\r", "", "1::2", "x::2::3::5", "1::2::9::5", "1::2::3::0"]
    df = spark.createDataFrame([(s,) for s in batch], "line string")
    checked = checked_rating_lines(df)
    assert checked.collect() == df.select("line", *parse_rating_line_columns(F.col("line"))).collect()
    valid = checked.where("error IS NULL").select("user_id", "movie_id", "rating", "ts")
    filters = [s for s in valid._jdf.queryExecution().executedPlan().toString().splitlines() if "Filter" in s]
    assert filters and not any("split" in s for s in filters)
