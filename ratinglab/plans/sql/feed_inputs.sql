-- Shared steps of the feed checks, in DuckDB SQL over rating_feed: split each
-- line on '::', trim blanks, tabs and carriage returns, check and type it.
WITH
f0 AS (
  SELECT seq, arrived_at, source, line, string_split(line, '::') AS fs,
         trim(line, E' \t\r') = '' AS is_empty FROM rating_feed
),
f1 AS (
  SELECT *, len(fs) AS nf,
         trim(fs[1], E' \t\r') AS u, trim(fs[2], E' \t\r') AS m, trim(fs[3], E' \t\r') AS r, trim(fs[4], E' \t\r') AS t
  FROM f0
),
f2 AS (
  SELECT *,
         regexp_full_match(coalesce(u, ''), '[0-9]+') AND regexp_full_match(coalesce(m, ''), '[0-9]+')
           AND regexp_full_match(coalesce(t, ''), '[0-9]+') AND regexp_full_match(coalesce(r, ''), '-?[0-9]+(\.[0-9]+)?')
           AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(m AS BIGINT) IS NOT NULL AS nums_ok,
         TRY_CAST(u AS BIGINT) AS uid, TRY_CAST(m AS BIGINT) AS mid, TRY_CAST(r AS DOUBLE) AS rv, TRY_CAST(t AS BIGINT) AS tv
  FROM f1
),
parsed AS (
  SELECT seq, arrived_at, source, line,
         CASE WHEN is_empty THEN 'empty'
              WHEN nf <> 4 THEN 'field_count'
              WHEN NOT nums_ok THEN 'bad_number'
              WHEN rv NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating_range'
              WHEN tv IS NULL OR NOT (tv > 0 AND tv < 10000000000) THEN 'ts_range' END AS error,
         uid, mid, rv, tv
  FROM f2
),
valid AS (
  SELECT seq, arrived_at, source, uid AS user_id, mid AS movie_id, rv AS rating, tv AS ts
  FROM parsed WHERE error IS NULL
),
dedup AS (
  SELECT min(seq) AS seq, arg_min(arrived_at, seq) AS arrived_at, user_id, movie_id, rating, ts
  FROM valid GROUP BY user_id, movie_id, rating, ts
),
usable AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts > 0 AND ts < 10000000000
),
cands AS (
  SELECT user_id, movie_id, rating, ts, 0 AS is_feed, -1 AS sq, 'history' AS origin FROM usable
  UNION ALL SELECT user_id, movie_id, rating, ts, 1, seq, 'feed' FROM valid
),
merged AS (
  SELECT user_id, movie_id, rating, ts, origin FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, is_feed DESC, sq DESC, rating DESC) AS rn
    FROM cands) WHERE rn = 1
)
