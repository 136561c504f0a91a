-- with: model_inputs
SELECT title, substring(title, 1, 25) AS title_25, count(*) AS ratings, avg(rating) AS avg_rating
FROM T WHERE title IS NOT NULL GROUP BY title ORDER BY avg_rating, title
