-- with: feed_inputs
SELECT movie_id, to_timestamp(floor(ts / 3600) * 3600) AS window_start, count(*) AS ratings, avg(rating) AS avg_rating
FROM dedup GROUP BY movie_id, floor(ts / 3600)
