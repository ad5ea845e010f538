"""Column-expression helpers built from Spark's native functions."""
