"""Operational reports for collectors and their managers as of a cutoff date."""
