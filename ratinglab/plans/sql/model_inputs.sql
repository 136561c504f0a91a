-- Shared steps for the model checks, in DuckDB SQL over the views ratings and
-- movies: clean, add features, split 90/10 by rating quartile, fit the four
-- shrunk effects and score the hold-out.  Query files that start with
-- "-- with: model_inputs" continue this WITH list.
WITH
usable AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts > 0 AND ts < 10000000000
),
cur AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM usable) WHERE rn = 1
),
enriched AS (
  SELECT c.user_id, c.movie_id, c.rating, c.ts, m.title, m.genres
  FROM cur c LEFT JOIN movies m ON c.movie_id = m.movie_id
),
feat0 AS (
  SELECT *, TRY_CAST(regexp_extract(right(title, 6), '[0-9]+') AS INTEGER) AS release_year,
         CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year
  FROM enriched
),
feat AS (
  SELECT *, CAST(round((rating_year - release_year) / 5.0) * 5 AS INTEGER) AS age_bucket FROM feat0
),
q1 AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts FROM feat),
s1 AS (
  SELECT f.*, CAST(1 + len(list_filter(q1.cuts[2:len(q1.cuts) - 1], lambda c: c < f.rating)) AS INTEGER) AS stratum,
         md5(concat('1:', f.user_id, ':', f.movie_id)) AS h
  FROM feat f, q1
),
o1 AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h) <= ceil(count(*) OVER (PARTITION BY stratum) * 0.1) AS held
  FROM s1
),
split AS (
  SELECT o.*, CASE WHEN o.held
      AND o.movie_id IN (SELECT movie_id FROM o1 WHERE NOT held)
      AND o.user_id IN (SELECT user_id FROM o1 WHERE NOT held) THEN 'holdout' ELSE 'train' END AS part
  FROM o1 o
),
T AS (SELECT user_id, movie_id, rating, ts, title, genres, release_year, rating_year, age_bucket FROM split WHERE part = 'train'),
H AS (SELECT user_id, movie_id, rating, ts, title, genres, release_year, rating_year, age_bucket FROM split WHERE part = 'holdout'),
mu AS (SELECT count(*) AS rows, avg(rating) AS mu FROM T),
item AS (
  SELECT movie_id, count(*) AS n, sum(rating - mu.mu) / (count(*) + 2.5) AS item_bias
  FROM T, mu GROUP BY movie_id
),
usr AS (
  SELECT T.user_id, count(*) AS n, sum(T.rating - mu.mu - i.item_bias) / (count(*) + 4.5) AS user_bias
  FROM T JOIN item i USING (movie_id), mu GROUP BY T.user_id
),
ttag AS (
  SELECT T.user_id, T.movie_id, T.rating, T.age_bucket, i.item_bias, u.user_bias,
         unnest(coalesce(string_split(T.genres, '|'), [NULL])) AS tag
  FROM T JOIN item i USING (movie_id) JOIN usr u USING (user_id)
),
utag AS (
  SELECT user_id, tag, count(*) AS n, sum(rating - mu.mu - item_bias - user_bias) / (count(*) + 15) AS tag_bias
  FROM ttag, mu GROUP BY user_id, tag
),
tsum AS (
  SELECT t.user_id, t.movie_id, any_value(t.rating) AS rating, any_value(t.age_bucket) AS age_bucket,
         any_value(t.item_bias) AS item_bias, any_value(t.user_bias) AS user_bias,
         count(*) AS k, sum(u.tag_bias) AS S
  FROM ttag t JOIN utag u ON t.user_id = u.user_id AND t.tag IS NOT DISTINCT FROM u.tag
  GROUP BY t.user_id, t.movie_id
),
age AS (
  SELECT age_bucket, count(*) AS n,
         sum(rating - mu.mu - item_bias - user_bias - (user_bias + S) / (k + 1)) / (count(*) + 20) AS age_bias
  FROM tsum, mu GROUP BY age_bucket
),
hx AS (
  SELECT h.user_id, h.movie_id, h.rating, h.title, h.genres, h.age_bucket,
         coalesce(i.item_bias, 0) AS item_bias, coalesce(u.user_bias, 0) AS user_bias, a.age_bias AS a_raw
  FROM H h LEFT JOIN item i USING (movie_id) LEFT JOIN usr u USING (user_id)
  LEFT JOIN age a ON h.age_bucket IS NOT DISTINCT FROM a.age_bucket
),
hk AS (
  SELECT x.user_id, x.movie_id, sum(ut.tag_bias) AS S, count(ut.tag_bias) AS k
  FROM (SELECT user_id, movie_id, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM H) x
  LEFT JOIN utag ut ON x.user_id = ut.user_id AND x.tag IS NOT DISTINCT FROM ut.tag
  GROUP BY x.user_id, x.movie_id
),
pred AS (
  SELECT hx.user_id, hx.movie_id, hx.rating, hx.title, hx.item_bias, hx.user_bias,
         CASE WHEN a_raw IS NOT NULL THEN (a_raw + coalesce(S, 0)) / (k + 1)
              WHEN k > 0 THEN S / k ELSE 0 END AS user_tag_bias,
         coalesce(a_raw, 0) AS age_bias
  FROM hx JOIN hk USING (user_id, movie_id)
),
scored AS (
  SELECT pred.*, mu.mu + item_bias + user_bias + user_tag_bias + age_bias AS pred FROM pred, mu
)
