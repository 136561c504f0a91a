-- with: model_inputs
SELECT user_id, movie_id, stratum, held AS is_holdout FROM o1
