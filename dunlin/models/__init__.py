"""Delinquency classifiers: training data, preprocessing, fitting, saving and scoring."""
