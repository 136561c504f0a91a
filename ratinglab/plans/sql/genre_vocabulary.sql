-- with: model_inputs
, tr AS (SELECT unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM feat),
mt AS (SELECT movie_id, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM movies),
a AS (SELECT tag, count(DISTINCT movie_id) AS movies FROM mt GROUP BY tag),
b AS (SELECT tag, count(*) AS ratings FROM tr GROUP BY tag)
SELECT CASE WHEN a.movies IS NOT NULL THEN a.tag ELSE b.tag END AS tag,
       coalesce(a.movies, 0) AS movies, coalesce(b.ratings, 0) AS ratings
FROM a FULL JOIN b ON a.tag IS NOT DISTINCT FROM b.tag
