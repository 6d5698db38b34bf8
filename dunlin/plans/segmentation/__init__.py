"""Client features, ratings and clustering."""
