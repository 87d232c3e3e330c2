"""Column expressions built from native Spark functions, and Arrow helpers for the NumPy steps."""
