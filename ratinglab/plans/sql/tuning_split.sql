-- with: tuning_inputs
SELECT user_id, movie_id, rating, age_bucket, part FROM inner_split
