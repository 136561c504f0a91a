-- with: catalog_inputs
, latest AS (
  SELECT movie_id, title, genres, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM changes)
  WHERE rn = 1
)
SELECT coalesce(l.movie_id, m.movie_id) AS movie_id,
       CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE m.genres END AS genres,
       l.updated_at
FROM movies m FULL JOIN latest l ON m.movie_id = l.movie_id
