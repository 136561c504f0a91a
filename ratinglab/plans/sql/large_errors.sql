-- with: model_inputs
SELECT user_id, movie_id, rating, pred, rating - pred AS error
FROM scored WHERE abs(rating - pred) > 1 ORDER BY user_id, movie_id LIMIT 10
