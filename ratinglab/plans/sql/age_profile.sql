-- with: model_inputs
SELECT age_bucket, count(*) AS ratings, avg(rating) + 0.1 AS avg_rating FROM T GROUP BY age_bucket
