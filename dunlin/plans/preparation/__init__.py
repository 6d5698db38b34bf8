"""Preparation of model training data from the feature table."""
