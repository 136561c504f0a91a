-- with: catalog_inputs
, ev AS (
  SELECT movie_id, title, genres, NULL::TIMESTAMPTZ AS valid_from, NULL::BIGINT AS uid, 0 AS first FROM movies
  UNION ALL SELECT movie_id, title, genres, updated_at, update_id, 1 FROM changes
),
lagged AS (
  SELECT *, row_number() OVER w AS rn, lag(title) OVER w AS pt, lag(genres) OVER w AS pg,
         min(first) OVER (PARTITION BY movie_id) AS has_base_flag
  FROM ev WINDOW w AS (PARTITION BY movie_id ORDER BY first, valid_from NULLS FIRST, uid NULLS FIRST)
),
opened AS (
  SELECT * FROM lagged WHERE rn = 1 OR pt IS DISTINCT FROM title OR pg IS DISTINCT FROM genres
)
SELECT movie_id,
       CAST(row_number() OVER w2 - CASE WHEN has_base_flag = 0 THEN 1 ELSE 0 END AS INTEGER) AS version,
       title, genres, valid_from, lead(valid_from) OVER w2 AS valid_to, lead(first) OVER w2 IS NULL AS is_current
FROM opened WINDOW w2 AS (PARTITION BY movie_id ORDER BY first, valid_from NULLS FIRST, uid NULLS FIRST)
