-- with: tune_curves
SELECT stage, lam, rmse FROM curves WHERE is_best
