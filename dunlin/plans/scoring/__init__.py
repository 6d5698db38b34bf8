"""Score invoices and what-if forms with the saved model."""
