-- with: model_inputs
SELECT user_id, movie_id, rating, ts, genres, age_bucket FROM T ORDER BY user_id, movie_id LIMIT 1000000
