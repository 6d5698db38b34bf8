"""Feature tables for training and for scoring."""
