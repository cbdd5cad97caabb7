"""Clinical business logic as DataFrame transformations. None of them writes a table."""
