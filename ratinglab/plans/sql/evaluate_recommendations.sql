-- with: model_inputs, list_inputs
, liked AS (SELECT H.user_id, H.movie_id FROM H, mu WHERE H.rating > mu.mu),
counts AS (SELECT m.movie_id, count(T.movie_id) AS n FROM movies m LEFT JOIN T USING (movie_id) GROUP BY m.movie_id),
ranked AS (
  SELECT s.user_id, s.movie_id,
         row_number() OVER (PARTITION BY s.user_id ORDER BY round(s.pred, 9) DESC, s.movie_id) AS model_rank,
         row_number() OVER (PARTITION BY s.user_id ORDER BY c.n DESC, s.movie_id) AS popular_rank
  FROM scored_movies s JOIN counts c USING (movie_id)
  WHERE s.user_id IN (SELECT user_id FROM liked)
    AND NOT EXISTS (SELECT 1 FROM T WHERE T.user_id = s.user_id AND T.movie_id = s.movie_id)
),
found AS (
  SELECT l.user_id, r.model_rank <= 10 AS hit, r.popular_rank <= 10 AS popular_hit
  FROM liked l LEFT JOIN ranked r USING (user_id, movie_id)
)
SELECT count(DISTINCT user_id) AS users, count(*) AS liked, count(*) FILTER (hit) AS hits,
       count(*) FILTER (popular_hit) AS popular_hits,
       count(*) FILTER (hit) / nullif(count(*), 0) AS recall, count(*) FILTER (popular_hit) / nullif(count(*), 0) AS popular_recall
FROM found
