-- with: model_inputs
SELECT user_id, movie_id, rating, ts FROM cur
