"""Column-level helpers: shared SQL expressions and alert message formatting."""
