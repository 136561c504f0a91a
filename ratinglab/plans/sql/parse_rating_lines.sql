-- with: feed_inputs
SELECT seq, arrived_at, source,
       CASE WHEN error IS NULL THEN uid END AS user_id, CASE WHEN error IS NULL THEN mid END AS movie_id,
       CASE WHEN error IS NULL THEN rv END AS rating, CASE WHEN error IS NULL THEN tv END AS ts, error
FROM parsed
