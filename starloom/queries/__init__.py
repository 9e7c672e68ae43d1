"""Ready-to-run queries. Each takes a SparkSession and an extract directory and returns a DataFrame.

Queries that write tables use a temporary warehouse. To persist those tables, call the underlying
plan directly with your own warehouse.
"""
