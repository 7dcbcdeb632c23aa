"""DataFrame transformations parameterized by keys and columns. None of them writes to a table."""
