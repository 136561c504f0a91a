SELECT movie_id, title, substring(title, 1, 25) AS title_25 FROM movies
