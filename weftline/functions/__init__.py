"""Column expressions, plus a few NumPy and Python helpers that run on executors."""
