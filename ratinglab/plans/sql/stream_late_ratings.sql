-- with: feed_inputs
SELECT seq, user_id, movie_id, ts, arrived_at,
       CAST(floor((epoch_us(arrived_at) - ts * CAST(1000000 AS BIGINT)) / 1000000) AS BIGINT) AS lateness_s
FROM dedup WHERE epoch_us(arrived_at) - ts * CAST(1000000 AS BIGINT) > CAST(3600000000 AS BIGINT)
