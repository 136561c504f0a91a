WITH r AS (SELECT * FROM ratings)
SELECT * FROM (VALUES
  ('null_rating', (SELECT count(*) FROM r WHERE rating IS NULL)),
  ('rating_out_of_scale', (SELECT count(*) FROM r WHERE rating IS NOT NULL
      AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))),
  ('null_ts', (SELECT count(*) FROM r WHERE ts IS NULL)),
  ('ts_out_of_range', (SELECT count(*) FROM r WHERE ts IS NOT NULL AND NOT (ts > 0 AND ts < 10000000000))),
  ('unknown_movie', (SELECT count(*) FROM r WHERE movie_id NOT IN (SELECT movie_id FROM movies))),
  ('exact_repeat', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r))),
  ('repeated_pair', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM r)))
) AS t("check", "rows")
