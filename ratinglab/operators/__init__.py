"""DataFrame-to-DataFrame operators: cleaning, features, splits, model, tuning,
reports, feed and catalogue handling."""
