-- with: model_inputs
SELECT CAST(row_number() OVER (ORDER BY i.item_bias DESC, i.movie_id) AS INTEGER) AS rank,
       i.movie_id, m.title, i.n, i.item_bias
FROM item i LEFT JOIN movies m USING (movie_id)
ORDER BY i.item_bias DESC, i.movie_id LIMIT 20
