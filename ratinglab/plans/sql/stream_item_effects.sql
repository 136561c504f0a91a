-- with: feed_inputs
, mm AS (SELECT avg(rating) AS mu FROM merged)
SELECT movie_id, count(*) AS n, sum(rating - mm.mu) / (count(*) + 2.5) AS item_bias FROM merged, mm GROUP BY movie_id
