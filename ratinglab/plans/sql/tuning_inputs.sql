-- with: model_inputs
-- Shared steps of the tuning checks: the inner split of the outer train (seed 2)
-- and the inner train mean.
, q2 AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts FROM T),
s2 AS (
  SELECT t.*, CAST(1 + len(list_filter(q2.cuts[2:len(q2.cuts) - 1], lambda c: c < t.rating)) AS INTEGER) AS stratum,
         md5(concat('2:', t.user_id, ':', t.movie_id)) AS h
  FROM T t, q2
),
o2 AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h) <= ceil(count(*) OVER (PARTITION BY stratum) / 10) AS held
  FROM s2
),
inner_split AS (
  SELECT o.*, CASE WHEN o.held THEN 'test' ELSE 'train' END AS part FROM o2 o
  WHERE NOT o.held OR (
        o.movie_id IN (SELECT movie_id FROM o2 WHERE NOT held)
    AND o.user_id IN (SELECT user_id FROM o2 WHERE NOT held)
    AND EXISTS (SELECT 1 FROM o2 x WHERE NOT x.held AND x.age_bucket IS NOT DISTINCT FROM o.age_bucket))
),
Ti AS (SELECT * FROM inner_split WHERE part = 'train'),
Te AS (SELECT * FROM inner_split WHERE part = 'test'),
mu2 AS (SELECT avg(rating) AS mu FROM Ti),
grid AS (SELECT CAST(i AS DOUBLE) / 2 AS lam FROM range(0, 41) r(i))
