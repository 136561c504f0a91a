-- with: tune_curves
SELECT stage, lam, rows, rmse, is_best FROM curves
