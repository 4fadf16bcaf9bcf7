"""Storage for pipeline output: Parquet tables with atomic commits."""
