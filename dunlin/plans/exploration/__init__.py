"""Descriptive statistics of the ledger and of the feature table."""
