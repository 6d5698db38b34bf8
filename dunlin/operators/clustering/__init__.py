"""Clustering algorithms and evaluation metrics for DataFrames of vectors."""
