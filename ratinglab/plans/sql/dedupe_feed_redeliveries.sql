-- with: feed_inputs
SELECT seq, arrived_at, user_id, movie_id, rating, ts FROM dedup
