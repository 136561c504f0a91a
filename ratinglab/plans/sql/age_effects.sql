-- with: model_inputs
SELECT age_bucket, n, age_bias FROM age
