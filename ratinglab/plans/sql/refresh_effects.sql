-- with: feed_inputs
, mean AS (SELECT count(*) AS n, avg(rating) AS mu FROM merged),
movie AS (
  SELECT movie_id, count(*) AS n, sum(rating - mu) / (count(*) + 2.5) AS bias FROM merged, mean GROUP BY movie_id
),
rater AS (
  SELECT user_id, count(*) AS n, sum(rating - mu - bias) / (count(*) + 4.5) AS bias
  FROM merged JOIN movie USING (movie_id), mean GROUP BY user_id
)
SELECT 'mu' AS effect, NULL::BIGINT AS movie_id, NULL::BIGINT AS user_id, n, mu AS bias FROM mean
UNION ALL SELECT 'item', movie_id, NULL, n, bias FROM movie
UNION ALL SELECT 'user', NULL, user_id, n, bias FROM rater
