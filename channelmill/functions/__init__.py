"""Column expressions for the platform's data formats, using only built-in Spark functions."""
