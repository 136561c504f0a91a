"""The current-ratings table against a dictionary that is updated line by line."""

import numpy as np
import pytest

from ratinglab.operators import feed

LINE = "seq long, user_id long, movie_id long, rating double, ts long"


def history(spark):
    return spark.createDataFrame([(u, m, 3.0, 100 + u) for u in range(20) for m in range(5)],
                                 "user_id long, movie_id long, rating double, ts long")


def lines(seed, n, first=0):
    """Made up for the test: some older, some of the same time, some for new users; one pair comes again and again."""
    rng = np.random.default_rng(seed)
    rows = [(first + i, int(rng.integers(25)), int(rng.integers(6)), float(rng.integers(1, 11)) / 2, int(rng.integers(90, 140)))
            for i in range(n)]
    return rows + [(first + n + i, 3, 3, 4.0, 110 + i // 2) for i in range(6)]


def state(rows):
    return {(r["user_id"], r["movie_id"]): (r["rating"], r["ts"], r["seq"]) for r in rows.collect()}


def merged(held, batch):
    """The table after the lines, and the lines that changed it in order of seq."""
    held, log = dict(held), []
    for seq, user, movie, rating, ts in sorted(batch):
        old = held.get((user, movie))
        if old is None or ts > old[1] or (ts == old[1] and rating != old[0]):
            log.append((seq, user, movie, rating, ts, *(old[:2] if old else (None, None))))
        if old is None or ts >= old[1]:
            held[user, movie] = (rating, ts, seq)
    return held, log


def test_change_log(spark):
    first = {(u, m): (3.0, 100 + u, None) for u in range(20) for m in range(5)}
    batch = lines(8, 200)
    got = feed.rating_changes(history(spark), spark.createDataFrame(batch, LINE))
    assert sorted(map(tuple, got.collect())) == merged(first, batch)[1]
