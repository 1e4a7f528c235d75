"""Column expressions and their vectorized batch helpers. Nothing in this package triggers a Spark job."""
