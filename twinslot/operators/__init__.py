"""DataFrame transformations that work on any keyed table."""
