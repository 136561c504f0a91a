-- with: feed_inputs
SELECT seq, arrived_at, source, line, error FROM parsed WHERE error IS NOT NULL
