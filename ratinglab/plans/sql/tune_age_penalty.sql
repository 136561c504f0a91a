-- with: tune_curves
SELECT lam, rows, rmse FROM curves WHERE stage = 'age'
