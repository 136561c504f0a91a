-- with: tune_curves
, age_fit AS (SELECT age_bucket, R / (n + (SELECT lam FROM ba)) AS age_bias FROM ag),
train_pred AS (
  SELECT t.rating, mu2.mu + t.item_bias + t.user_bias + (t.user_bias + t.S + t.S / t.k) / (t.k + 2)
           + coalesce(a.age_bias, 0) AS pred
  FROM trs t LEFT JOIN age_fit a ON t.age_bucket IS NOT DISTINCT FROM a.age_bucket, mu2
),
test_pred AS (
  SELECT e.rating, mu2.mu + e.item_bias + e.user_bias
           + CASE WHEN a.age_bias IS NOT NULL THEN (a.age_bias + coalesce(e.S, 0)) / (e.k + 1)
                  WHEN e.k > 0 THEN e.S / e.k ELSE 0 END
           + coalesce(a.age_bias, 0) AS pred
  FROM tes e LEFT JOIN age_fit a ON e.age_bucket IS NOT DISTINCT FROM a.age_bucket, mu2
)
SELECT (SELECT lam FROM bi) AS lam_item, (SELECT lam FROM bu) AS lam_user, (SELECT lam FROM bt) AS lam_user_tag,
       (SELECT lam FROM ba) AS lam_age,
       (SELECT sqrt(avg((rating - pred) ^ 2)) FROM train_pred) AS train_rmse,
       (SELECT sqrt(avg((rating - pred) ^ 2)) FROM test_pred) AS test_rmse
