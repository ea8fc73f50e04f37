"""DataFrame-in, DataFrame-out operators: survey shares, upsets, similarity, splits."""
