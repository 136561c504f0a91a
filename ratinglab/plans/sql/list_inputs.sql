-- Every user's predicted rating of every movie in the catalogue, in the year of the latest rating.
WITH
dated AS (
  SELECT movie_id, genres, CAST(round(((SELECT max(rating_year) FROM feat) - TRY_CAST(regexp_extract(right(title, 6), '[0-9]+')
         AS INTEGER)) / 5.0) * 5 AS INTEGER) AS age_bucket
  FROM movies
),
movie_base AS (
  SELECT d.movie_id, coalesce(i.item_bias, 0) AS item_bias, a.age_bias AS a_raw
  FROM dated d LEFT JOIN item i USING (movie_id) LEFT JOIN age a ON d.age_bucket IS NOT DISTINCT FROM a.age_bucket
),
movie_tags AS (
  SELECT u.user_id, t.movie_id, sum(u.tag_bias) AS S, count(*) AS k
  FROM (SELECT movie_id, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM movies) t
  JOIN utag u ON t.tag IS NOT DISTINCT FROM u.tag
  GROUP BY u.user_id, t.movie_id
),
scored_movies AS (
  SELECT u.user_id, b.movie_id,
         mu.mu + b.item_bias + coalesce(r.user_bias, 0) + coalesce(b.a_raw, 0)
         + CASE WHEN b.a_raw IS NOT NULL THEN (b.a_raw + coalesce(t.S, 0)) / (coalesce(t.k, 0) + 1)
                WHEN t.k > 0 THEN t.S / t.k ELSE 0 END AS pred
  FROM (SELECT DISTINCT user_id FROM cur) u CROSS JOIN movie_base b CROSS JOIN mu
  LEFT JOIN usr r ON r.user_id = u.user_id
  LEFT JOIN movie_tags t ON t.user_id = u.user_id AND t.movie_id = b.movie_id
)
