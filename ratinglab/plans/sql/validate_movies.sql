SELECT * FROM (VALUES
  ('no_release_year', (SELECT count(*) FROM movies WHERE TRY_CAST(regexp_extract(right(title, 6), '[0-9]+') AS INTEGER) IS NULL)),
  ('null_genres', (SELECT count(*) FROM movies WHERE genres IS NULL)),
  ('empty_genres', (SELECT count(*) FROM movies WHERE genres = '')),
  ('no_genres_listed', (SELECT count(*) FROM movies WHERE genres = '(no genres listed)')),
  ('shared_title', (SELECT count(*) FROM movies WHERE title IN
      (SELECT title FROM movies GROUP BY title HAVING count(DISTINCT movie_id) > 1))),
  ('edge_blank', (SELECT count(*) FROM movies WHERE title LIKE ' %' OR title LIKE '% '))
) AS t("check", "movies")
