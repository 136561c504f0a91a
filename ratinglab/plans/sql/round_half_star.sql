-- with: model_inputs
SELECT user_id, movie_id, pred, round_even(pred / 0.5, 0) * 0.5 AS pred_half FROM scored
