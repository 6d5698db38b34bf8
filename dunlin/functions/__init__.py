"""Column expressions for the debt collection domain: point-in-time states, scores and rules."""
