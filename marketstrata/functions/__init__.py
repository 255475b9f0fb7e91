"""Column expressions shared by the jobs. All use only Spark's built-in functions."""
