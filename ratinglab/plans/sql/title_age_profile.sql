-- with: model_inputs
SELECT age_bucket, title, count(*) AS ratings, avg(rating) AS avg_rating
FROM T WHERE title IS NOT NULL GROUP BY age_bucket, title
