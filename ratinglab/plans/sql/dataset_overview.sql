-- with: model_inputs
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       (SELECT count(*) FROM (SELECT DISTINCT unnest(coalesce(string_split(genres, '|'), [NULL])) FROM feat)) AS tags,
       avg(rating) AS mu, min(ts) AS min_ts, max(ts) AS max_ts FROM feat
