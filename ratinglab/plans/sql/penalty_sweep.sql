-- with: tuning_inputs
, kt AS (
  SELECT 'movie_id' AS grouping, movie_id AS key, rating FROM Ti
  UNION ALL SELECT 'user_id', user_id, rating FROM Ti
  UNION ALL SELECT 'age_bucket', age_bucket, rating FROM Ti
),
ke AS (
  SELECT 'movie_id' AS grouping, movie_id AS key, rating FROM Te
  UNION ALL SELECT 'user_id', user_id, rating FROM Te
  UNION ALL SELECT 'age_bucket', age_bucket, rating FROM Te
),
st AS (SELECT grouping, key, count(*) AS n, sum(rating - mu2.mu) AS R FROM kt, mu2 GROUP BY grouping, key)
SELECT e.grouping, g.lam, count(*) AS rows, sqrt(avg((e.rating - (mu2.mu + s.R / (s.n + g.lam))) ^ 2)) AS rmse
FROM ke e JOIN st s ON e.grouping = s.grouping AND e.key IS NOT DISTINCT FROM s.key, grid g, mu2
GROUP BY e.grouping, g.lam
