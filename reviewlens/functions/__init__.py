"""Column-expression builders: every text rule is a native Spark expression."""
