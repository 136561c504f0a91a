-- with: model_inputs
SELECT rows, mu FROM mu
