-- with: tune_curves
SELECT stage, lam, rows, rmse FROM curves
