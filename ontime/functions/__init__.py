"""Column expressions: native Spark expressions, no Python UDFs."""
