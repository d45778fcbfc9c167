"""Named jobs. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

A job only wires inputs to the library. Jobs that write use a temporary warehouse in scratch
space. Each job module has a matching ``*_sql`` module with DuckDB reference queries for tests.
"""
