-- with: model_inputs
SELECT 'mu' AS effect, NULL::BIGINT AS movie_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS tag,
       NULL::INTEGER AS age_bucket, rows AS n, mu AS bias FROM mu
UNION ALL SELECT 'item', movie_id, NULL, NULL, NULL, n, item_bias FROM item
UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, n, user_bias FROM usr
UNION ALL SELECT 'user_tag', NULL, user_id, tag, NULL, n, tag_bias FROM utag
UNION ALL SELECT 'age', NULL, NULL, NULL, age_bucket, n, age_bias FROM age
