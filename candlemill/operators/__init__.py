"""DataFrame transformations. None of them writes to a caller-owned location."""
