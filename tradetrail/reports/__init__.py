"""Dashboard datasets, computed for all issuers and owners at once."""
