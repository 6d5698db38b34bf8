"""Receivables analytics on Apache Spark: which unpaid invoices to chase first, and how."""

__version__ = "0.1.0"
