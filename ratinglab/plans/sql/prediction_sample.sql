-- with: model_inputs
SELECT user_id, movie_id, title, rating, round_even(pred / 0.5, 0) * 0.5 AS pred_half
FROM scored ORDER BY md5(concat('sample:', user_id, ':', movie_id)) LIMIT 20
