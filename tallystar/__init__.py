"""Build, scale up, validate, tune and query a sales star schema with PySpark."""
