"""Column expressions using Spark's built-in functions. All are independent of the session time zone and ANSI mode."""
