-- with: feed_inputs
SELECT d.user_id, d.movie_id, d.rating, d.ts, d.seq FROM dedup d
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = d.user_id AND r.movie_id = d.movie_id
                  AND r.rating = d.rating AND r.ts = d.ts)
