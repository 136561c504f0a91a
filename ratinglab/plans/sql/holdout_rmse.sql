-- with: model_inputs
SELECT (SELECT rows FROM mu) AS train_rows, count(*) AS holdout_rows, any_value(mu.mu) AS mu,
       sqrt(avg((rating - mu.mu) ^ 2)) AS rmse_mu,
       sqrt(avg((rating - mu.mu - item_bias) ^ 2)) AS rmse_item,
       sqrt(avg((rating - mu.mu - item_bias - user_bias) ^ 2)) AS rmse_item_user,
       sqrt(avg((rating - pred) ^ 2)) AS rmse
FROM scored, mu
