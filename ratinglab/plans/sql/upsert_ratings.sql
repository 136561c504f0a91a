-- with: feed_inputs
SELECT user_id, movie_id, rating, ts, origin FROM merged
