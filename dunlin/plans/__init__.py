"""Batch jobs. Each takes a SparkSession and the location of the input tables, and returns a DataFrame."""
