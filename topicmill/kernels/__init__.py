"""NumPy and Arrow helpers that work on one batch of rows inside a Spark task."""
