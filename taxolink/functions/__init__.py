"""Column expressions, and the small NumPy and Arrow helpers that run inside tasks."""
