-- with: tune_curves
SELECT stage, 'Best RMSE: ' || regexp_replace(regexp_replace(printf('%.6f', round_even(rmse, 6)), '0+$', ''), '\.$', '') AS label
FROM curves WHERE is_best
