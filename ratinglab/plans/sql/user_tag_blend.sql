-- with: model_inputs
SELECT user_id, movie_id, CAST(k AS INTEGER) AS k, (user_bias + S) / (k + 1) AS user_tag_bias,
       S / k AS user_tag_bias_clean
FROM tsum
