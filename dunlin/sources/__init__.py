"""Input table readers and output publishing."""
