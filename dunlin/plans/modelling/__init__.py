"""Fitting, comparing and tuning the delinquency classifiers."""
