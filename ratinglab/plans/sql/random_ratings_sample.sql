-- with: model_inputs
SELECT user_id, movie_id, rating, ts FROM cur ORDER BY md5(concat('1:', user_id, ':', movie_id)) LIMIT 5
