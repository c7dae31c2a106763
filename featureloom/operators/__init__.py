"""DataFrame operations that require no fitting: joins, windows, splits, profiles and metrics."""
