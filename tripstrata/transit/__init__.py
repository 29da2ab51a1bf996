"""DataFrame transformations for decoded transit feeds."""
