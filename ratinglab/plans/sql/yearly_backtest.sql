-- with: model_inputs
, ys AS (SELECT DISTINCT rating_year AS y FROM feat WHERE rating_year > (SELECT min(rating_year) FROM feat)),
past AS (SELECT ys.y, f.* FROM feat f JOIN ys ON f.rating_year < ys.y),
ymu AS (SELECT y, count(*) AS rows, avg(rating) AS mu FROM past GROUP BY y),
yitem AS (SELECT y, movie_id, sum(rating - mu) / (count(*) + 2.5) AS item_bias FROM past JOIN ymu USING (y) GROUP BY y, movie_id),
yuser AS (
  SELECT y, user_id, sum(rating - mu - item_bias) / (count(*) + 4.5) AS user_bias
  FROM past JOIN ymu USING (y) JOIN yitem USING (y, movie_id) GROUP BY y, user_id
),
ytags AS (
  SELECT y, user_id, movie_id, age_bucket, user_bias, rating - mu - item_bias - user_bias AS e,
         unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag
  FROM past JOIN ymu USING (y) JOIN yitem USING (y, movie_id) JOIN yuser USING (y, user_id)
),
ytag AS (SELECT y, user_id, tag, sum(e) / (count(*) + 15) AS tag_bias FROM ytags GROUP BY y, user_id, tag),
yblend AS (
  SELECT t.y, t.user_id, t.movie_id, any_value(t.age_bucket) AS age_bucket,
         any_value(t.e) - (any_value(t.user_bias) + sum(g.tag_bias)) / (count(*) + 1) AS e
  FROM ytags t JOIN ytag g ON t.y = g.y AND t.user_id = g.user_id AND t.tag IS NOT DISTINCT FROM g.tag
  GROUP BY t.y, t.user_id, t.movie_id
),
yage AS (SELECT y, age_bucket, sum(e) / (count(*) + 20) AS age_bias FROM yblend GROUP BY y, age_bucket),
now AS (
  SELECT f.rating_year AS y, f.user_id, f.movie_id, f.rating, f.age_bucket,
         unnest(coalesce(string_split(f.genres, '|'), [NULL])) AS tag
  FROM feat f JOIN ys ON f.rating_year = ys.y
),
nowtags AS (
  SELECT n.y, n.user_id, n.movie_id, any_value(n.rating) AS rating, any_value(n.age_bucket) AS age_bucket,
         count(g.tag_bias) AS k, coalesce(sum(g.tag_bias), 0) AS S
  FROM now n LEFT JOIN ytag g ON n.y = g.y AND n.user_id = g.user_id AND n.tag IS NOT DISTINCT FROM g.tag
  GROUP BY n.y, n.user_id, n.movie_id
),
guess AS (
  SELECT n.y, n.rating, m.rows, m.mu, u.user_id IS NULL AS is_new,
         m.mu + coalesce(i.item_bias, 0) + coalesce(u.user_bias, 0) + coalesce(a.age_bias, 0)
         + CASE WHEN a.age_bias IS NOT NULL THEN (a.age_bias + n.S) / (n.k + 1) WHEN n.k > 0 THEN n.S / n.k ELSE 0 END AS pred
  FROM nowtags n JOIN ymu m ON n.y = m.y
  LEFT JOIN yitem i ON n.y = i.y AND n.movie_id = i.movie_id
  LEFT JOIN yuser u ON n.y = u.y AND n.user_id = u.user_id
  LEFT JOIN yage a ON n.y = a.y AND n.age_bucket IS NOT DISTINCT FROM a.age_bucket
)
SELECT y AS rating_year, any_value(rows) AS train_rows, count(*) AS scored_rows,
       count(*) FILTER (WHERE is_new) AS new_user_rows,
       sqrt(avg((rating - mu) ^ 2)) AS rmse_mu, sqrt(avg((rating - pred) ^ 2)) AS rmse
FROM guess GROUP BY y
