"""DataFrame transformations, grouped by subject."""
