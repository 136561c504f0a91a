-- with: model_inputs
SELECT user_id, movie_id, rating, age_bucket, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM feat
