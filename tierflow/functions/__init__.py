"""Column expressions: ``Column -> Column`` functions, all built-in Spark SQL."""
