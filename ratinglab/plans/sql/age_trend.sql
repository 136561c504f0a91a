-- with: model_inputs
, pts AS (
  SELECT title, age_bucket AS x, avg(rating) AS y FROM T
  WHERE title IS NOT NULL AND age_bucket IS NOT NULL GROUP BY title, age_bucket
),
sized AS (SELECT *, CAST(floor(0.75 * count(*) OVER (PARTITION BY title)) AS INTEGER) AS q FROM pts),
pairs AS (
  SELECT a.title, a.x AS x0, a.y AS y0, a.q, b.x, b.y, abs(b.x - a.x) AS d,
         row_number() OVER (PARTITION BY a.title, a.x ORDER BY abs(b.x - a.x)) AS rk
  FROM sized a JOIN pts b ON a.title = b.title
),
hs AS (SELECT title, x0, any_value(y0) AS y0, max(CASE WHEN rk = q THEN d END) AS h FROM pairs GROUP BY title, x0),
w AS (
  SELECT p.title, p.x0, p.x - p.x0 AS dx, p.y, power(1 - power(p.d / hs.h, 3), 3) AS w
  FROM pairs p JOIN hs ON p.title = hs.title AND p.x0 = hs.x0
  WHERE hs.h > 0 AND p.d < hs.h
),
mom AS (
  SELECT title, x0, count(*) AS npos,
         sum(w) AS s0, sum(w * dx) AS s1, sum(w * dx * dx) AS s2, sum(w * dx ^ 3) AS s3, sum(w * dx ^ 4) AS s4,
         sum(w * y) AS t0, sum(w * y * dx) AS t1, sum(w * y * dx * dx) AS t2
  FROM w GROUP BY title, x0
),
sol AS (
  SELECT title, x0, npos,
         s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
         t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS det_a
  FROM mom
)
SELECT hs.title, hs.x0 AS age_bucket, hs.y0 AS avg_rating,
       CASE WHEN sol.npos >= 3 THEN sol.det_a / sol.det END AS trend
FROM hs LEFT JOIN sol ON hs.title = sol.title AND hs.x0 = sol.x0
