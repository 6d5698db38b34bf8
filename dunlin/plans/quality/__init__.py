"""Data quality audits for the source tables and the feature table."""
