-- with: model_inputs
, bounds AS (
  SELECT CAST(i AS INTEGER) AS stratum, cuts[i] AS lower, cuts[i + 1] AS upper FROM q1, range(1, len(cuts)) r(i)
  UNION ALL SELECT 1, cuts[1], cuts[1] FROM q1 WHERE len(cuts) = 1
),
ps AS (
  SELECT s.*, CAST(1 + len(list_filter(q1.cuts[2:len(q1.cuts) - 1], lambda c: c < s.rating)) AS INTEGER) AS stratum
  FROM scored s, q1
)
SELECT b.stratum, b.lower, b.upper, count(*) AS rows, sqrt(avg((ps.rating - ps.pred) ^ 2)) AS rmse,
       sqrt(avg((ps.rating - (mu.mu + ps.item_bias + ps.user_bias)) ^ 2)) AS rmse_item_user
FROM ps JOIN bounds b USING (stratum), mu
GROUP BY b.stratum, b.lower, b.upper
