-- with: model_inputs
SELECT movie_id, any_value(title) AS title, count(*) AS ratings, avg(rating) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts FROM feat GROUP BY movie_id
