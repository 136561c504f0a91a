SELECT movie_id, title, TRY_CAST(regexp_extract(right(title, 6), '[0-9]+') AS INTEGER) AS release_year FROM movies
