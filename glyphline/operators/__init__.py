"""DataFrame transformations for features, training, scoring, metrics and model history."""
