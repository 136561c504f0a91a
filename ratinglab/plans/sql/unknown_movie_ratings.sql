SELECT movie_id, count(*) AS rows, count(DISTINCT user_id) AS users, max(ts) AS last_ts
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
