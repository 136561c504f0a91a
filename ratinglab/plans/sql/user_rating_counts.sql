-- with: model_inputs
SELECT user_id, count(*) AS ratings, avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM cur GROUP BY user_id
