-- with: model_inputs
SELECT h.user_id, h.movie_id, h.rating, coalesce(i.item_bias, 0) AS item_bias, coalesce(u.user_bias, 0) AS user_bias,
       mu.mu AS pred_mu, mu.mu + coalesce(i.item_bias, 0) AS pred_item,
       mu.mu + coalesce(i.item_bias, 0) + coalesce(u.user_bias, 0) AS pred_item_user
FROM H h LEFT JOIN item i USING (movie_id) LEFT JOIN usr u USING (user_id), mu
