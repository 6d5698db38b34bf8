"""Evaluate classifier robustness to data drift, perturbed inputs and load."""
