"""Column expressions using Spark's built-in functions. Arguments are column names or SQL expressions."""
