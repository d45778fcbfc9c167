"""Reusable scalar functions, implemented as Spark SQL expressions."""
