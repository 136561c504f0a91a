-- with: model_inputs
SELECT user_id, tag, n, tag_bias FROM utag
