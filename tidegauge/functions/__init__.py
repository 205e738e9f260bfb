"""Column expressions that use only Spark built-in functions and return null instead of raising on invalid input."""
