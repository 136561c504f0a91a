-- with: model_inputs
SELECT movie_id, CAST(count(*) AS DOUBLE) AS ratings FROM cur GROUP BY movie_id ORDER BY ratings DESC, movie_id LIMIT 100
