-- with: model_inputs
SELECT title, count(*) AS ratings, avg(rating) AS avg_rating
FROM T WHERE title IS NOT NULL GROUP BY title ORDER BY ratings, title
