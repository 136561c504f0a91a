-- with: model_inputs
, tr AS (SELECT user_id, rating, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM feat)
SELECT tag, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating FROM tr GROUP BY tag
