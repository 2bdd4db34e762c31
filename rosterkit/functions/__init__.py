"""Column expressions: every per-row rule as a built-in Spark SQL expression (no Python UDF)."""
