-- Shared steps of the catalogue checks over movie_updates: drop a trailing
-- carriage return, cut at the first two '::', check the id.
WITH
c0 AS (
  SELECT update_id, updated_at, regexp_replace(line, '\r$', '') AS txt FROM movie_updates
),
c1 AS (
  SELECT *, strpos(txt, '::') AS p1 FROM c0
),
c2 AS (
  SELECT *, CASE WHEN p1 > 0 THEN substr(txt, 1, p1 - 1) ELSE txt END AS f1,
            CASE WHEN p1 > 0 THEN substr(txt, p1 + 2) END AS rest FROM c1
),
c3 AS (
  SELECT *, CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') > 0 THEN substr(rest, 1, strpos(rest, '::') - 1) ELSE rest END AS f2,
            CASE WHEN rest IS NOT NULL AND strpos(rest, '::') > 0 THEN substr(rest, strpos(rest, '::') + 2) ELSE '' END AS f3,
            trim(f1, ' ') AS idtxt
  FROM c2
),
pm AS (
  SELECT update_id, updated_at,
         CASE WHEN txt = '' THEN 'empty' WHEN NOT regexp_full_match(idtxt, '[0-9]+') OR TRY_CAST(idtxt AS BIGINT) IS NULL THEN 'bad_id' END AS error,
         TRY_CAST(idtxt AS BIGINT) AS mid, f2, f3
  FROM c3
),
changes AS (SELECT update_id, updated_at, mid AS movie_id, f2 AS title, f3 AS genres FROM pm WHERE error IS NULL)
