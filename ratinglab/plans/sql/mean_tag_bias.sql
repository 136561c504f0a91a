-- with: model_inputs
SELECT user_id, movie_id, CAST(k AS INTEGER) AS k, CASE WHEN k > 0 THEN S / k END AS mean_tag_bias FROM hk
