-- with: model_inputs
SELECT movie_id, n, item_bias FROM item
