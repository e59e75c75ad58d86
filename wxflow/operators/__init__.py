"""DataFrame-to-DataFrame building blocks: metrics, pairs, windows, validation, merges."""
