-- with: model_inputs
, fx0 AS (
  SELECT seq, arrived_at, source, string_split(line, '::') AS fs, trim(line, E' \t\r') = '' AS is_empty FROM rating_feed
),
fx1 AS (
  SELECT *, len(fs) AS nf, trim(fs[1], E' \t\r') AS u, trim(fs[2], E' \t\r') AS m,
         trim(fs[3], E' \t\r') AS r, trim(fs[4], E' \t\r') AS t FROM fx0
),
fx2 AS (
  SELECT seq, arrived_at, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id,
         TRY_CAST(r AS DOUBLE) AS rating, TRY_CAST(t AS BIGINT) AS ts
  FROM fx1
  WHERE NOT is_empty AND nf = 4
    AND regexp_full_match(coalesce(u, ''), '[0-9]+') AND regexp_full_match(coalesce(m, ''), '[0-9]+')
    AND regexp_full_match(coalesce(t, ''), '[0-9]+') AND regexp_full_match(coalesce(r, ''), '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(m AS BIGINT) IS NOT NULL
    AND TRY_CAST(r AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND TRY_CAST(t AS BIGINT) > 0 AND TRY_CAST(t AS BIGINT) < 10000000000
),
fd AS (
  SELECT min(seq) AS seq, arg_min(arrived_at, seq) AS arrived_at, user_id, movie_id, rating, ts
  FROM fx2 GROUP BY user_id, movie_id, rating, ts
),
ff AS (
  SELECT d.*, mv.genres,
         CAST(round((year(DATE '1970-01-01' + CAST(floor(d.ts / 86400) AS INTEGER))
                     - TRY_CAST(regexp_extract(right(mv.title, 6), '[0-9]+') AS INTEGER)) / 5.0) * 5 AS INTEGER) AS age_bucket
  FROM fd d LEFT JOIN movies mv USING (movie_id)
),
fb AS (
  SELECT f.seq, f.arrived_at, f.rating, coalesce(i.item_bias, 0) AS item_bias, coalesce(u.user_bias, 0) AS user_bias,
         a.age_bias AS a_raw
  FROM ff f LEFT JOIN item i USING (movie_id) LEFT JOIN usr u USING (user_id)
  LEFT JOIN age a ON f.age_bucket IS NOT DISTINCT FROM a.age_bucket
),
fk AS (
  SELECT x.seq, sum(ut.tag_bias) AS S, count(ut.tag_bias) AS k
  FROM (SELECT seq, user_id, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM ff) x
  LEFT JOIN utag ut ON x.user_id = ut.user_id AND x.tag IS NOT DISTINCT FROM ut.tag
  GROUP BY x.seq
),
fp AS (
  SELECT fb.*, mu.mu + item_bias + user_bias
           + CASE WHEN a_raw IS NOT NULL THEN (a_raw + coalesce(S, 0)) / (k + 1) WHEN k > 0 THEN S / k ELSE 0 END
           + coalesce(a_raw, 0) AS pred
  FROM fb JOIN fk USING (seq), mu
)
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, count(*) AS ratings,
       sqrt(avg((rating - pred) ^ 2)) AS rmse
FROM fp GROUP BY 1
