"""DataFrame operators that work on any keyed change feed."""
