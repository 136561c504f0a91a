-- with: model_inputs
SELECT user_id, movie_id, rating, item_bias, user_bias, user_tag_bias, age_bias, pred FROM scored
