-- with: tuning_inputs
-- Shared: the four greedy tuning curves (item, user, user_tag, age) and their best penalties.
, ci AS (
  SELECT g.lam, count(*) AS rows, sqrt(avg((e.rating - (mu2.mu + i.R / (i.n + g.lam))) ^ 2)) AS rmse
  FROM Te e JOIN (SELECT movie_id, count(*) AS n, sum(rating - mu2.mu) AS R FROM Ti, mu2 GROUP BY movie_id) i USING (movie_id),
       grid g, mu2
  GROUP BY g.lam
),
bi AS (SELECT lam FROM ci ORDER BY round(rmse, 9), lam LIMIT 1),
it AS (SELECT movie_id, sum(rating - mu2.mu) / (count(*) + (SELECT lam FROM bi)) AS item_bias FROM Ti, mu2 GROUP BY movie_id),
tiu AS (SELECT Ti.*, it.item_bias FROM Ti JOIN it USING (movie_id)),
teu AS (SELECT Te.*, coalesce(it.item_bias, 0) AS item_bias FROM Te LEFT JOIN it USING (movie_id)),
cu AS (
  SELECT g.lam, count(*) AS rows,
         sqrt(avg((e.rating - (mu2.mu + e.item_bias + u.R / (u.n + g.lam))) ^ 2)) AS rmse
  FROM teu e JOIN (SELECT user_id, count(*) AS n, sum(rating - mu2.mu - item_bias) AS R FROM tiu, mu2 GROUP BY user_id) u
       USING (user_id), grid g, mu2
  GROUP BY g.lam
),
bu AS (SELECT lam FROM cu ORDER BY round(rmse, 9), lam LIMIT 1),
us AS (SELECT user_id, sum(rating - mu2.mu - item_bias) / (count(*) + (SELECT lam FROM bu)) AS user_bias FROM tiu, mu2 GROUP BY user_id),
tit AS (
  SELECT t.user_id, t.movie_id, t.rating, t.age_bucket, t.item_bias, us.user_bias,
         unnest(coalesce(string_split(t.genres, '|'), [NULL])) AS tag
  FROM tiu t JOIN us USING (user_id)
),
tet AS (
  SELECT t.user_id, t.movie_id, t.rating, t.age_bucket, t.item_bias, coalesce(us.user_bias, 0) AS user_bias,
         unnest(coalesce(string_split(t.genres, '|'), [NULL])) AS tag
  FROM teu t LEFT JOIN us USING (user_id)
),
tsg AS (SELECT user_id, tag, count(*) AS n, sum(rating - mu2.mu - item_bias - user_bias) AS R FROM tit, mu2 GROUP BY user_id, tag),
ct AS (
  SELECT g.lam, count(*) AS rows,
         sqrt(avg((e.rating - (mu2.mu + e.item_bias + e.user_bias + s.R / (s.n + g.lam))) ^ 2)) AS rmse
  FROM tet e JOIN tsg s ON e.user_id = s.user_id AND e.tag IS NOT DISTINCT FROM s.tag, grid g, mu2
  GROUP BY g.lam
),
bt AS (SELECT lam FROM ct ORDER BY round(rmse, 9), lam LIMIT 1),
ute AS (SELECT user_id, tag, R / (n + (SELECT lam FROM bt)) AS tag_bias FROM tsg),
trs AS (
  SELECT t.user_id, t.movie_id, any_value(t.rating) AS rating, any_value(t.age_bucket) AS age_bucket,
         any_value(t.item_bias) AS item_bias, any_value(t.user_bias) AS user_bias,
         count(*) AS k, sum(u.tag_bias) AS S
  FROM tit t JOIN ute u ON t.user_id = u.user_id AND t.tag IS NOT DISTINCT FROM u.tag
  GROUP BY t.user_id, t.movie_id
),
tes AS (
  SELECT t.user_id, t.movie_id, any_value(t.rating) AS rating, any_value(t.age_bucket) AS age_bucket,
         any_value(t.item_bias) AS item_bias, any_value(t.user_bias) AS user_bias,
         count(u.tag_bias) AS k, sum(u.tag_bias) AS S
  FROM tet t LEFT JOIN ute u ON t.user_id = u.user_id AND t.tag IS NOT DISTINCT FROM u.tag
  GROUP BY t.user_id, t.movie_id
),
ag AS (
  SELECT age_bucket, count(*) AS n,
         sum(rating - mu2.mu - item_bias - user_bias - (user_bias + S + S / k) / (k + 2)) AS R
  FROM trs, mu2 GROUP BY age_bucket
),
ca AS (
  SELECT g.lam, count(*) AS rows,
         sqrt(avg((e.rating - (mu2.mu + e.item_bias + e.user_bias
             + CASE WHEN e.k > 0 THEN e.S / e.k ELSE 0 END
             + coalesce(a.R / (a.n + g.lam), 0))) ^ 2)) AS rmse
  FROM tes e LEFT JOIN ag a ON e.age_bucket IS NOT DISTINCT FROM a.age_bucket, grid g, mu2
  GROUP BY g.lam
),
ba AS (SELECT lam FROM ca ORDER BY round(rmse, 9), lam LIMIT 1),
curves AS (
  SELECT 'item' AS stage, lam, rows, rmse, lam = (SELECT lam FROM bi) AS is_best FROM ci
  UNION ALL SELECT 'user', lam, rows, rmse, lam = (SELECT lam FROM bu) FROM cu
  UNION ALL SELECT 'user_tag', lam, rows, rmse, lam = (SELECT lam FROM bt) FROM ct
  UNION ALL SELECT 'age', lam, rows, rmse, lam = (SELECT lam FROM ba) FROM ca
)
