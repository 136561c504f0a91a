-- with: model_inputs
, tblend AS (
  SELECT *, (user_bias + S + S / k) / (k + 2) AS blend FROM tsum
),
tage AS (
  SELECT age_bucket, sum(rating - mu.mu - item_bias - user_bias - blend) / (count(*) + 20) AS age_bias
  FROM tblend, mu GROUP BY age_bucket
)
SELECT count(*) AS rows,
       sqrt(avg((rating - (mu.mu + item_bias + user_bias + blend + a.age_bias)) ^ 2)) AS rmse
FROM tblend b JOIN tage a ON b.age_bucket IS NOT DISTINCT FROM a.age_bucket, mu
