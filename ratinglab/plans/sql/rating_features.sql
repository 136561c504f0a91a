-- with: model_inputs
SELECT user_id, movie_id, rating, ts, title, genres, release_year, rating_year, age_bucket FROM feat
