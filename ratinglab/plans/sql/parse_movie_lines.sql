-- with: catalog_inputs
SELECT update_id, updated_at, CASE WHEN error IS NULL THEN mid END AS movie_id,
       CASE WHEN error IS NULL THEN f2 END AS title, CASE WHEN error IS NULL THEN f3 END AS genres, error
FROM pm
