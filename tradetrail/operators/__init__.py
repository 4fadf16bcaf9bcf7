"""DataFrame transformations: data models, data quality checks and skew-safe operators."""
