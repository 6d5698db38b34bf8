"""Point-in-time invoice and client features, computed without look-ahead."""
