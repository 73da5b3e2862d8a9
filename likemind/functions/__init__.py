"""Column expressions and per-batch helpers. Nothing here triggers a Spark job."""
