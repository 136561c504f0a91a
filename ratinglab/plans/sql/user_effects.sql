-- with: model_inputs
SELECT user_id, n, user_bias FROM usr
