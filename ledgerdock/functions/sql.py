"""Helpers for composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Columns = Mapping[str, str]
"""Mapping of column names to SQL types, in schema order."""

PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
"""Window frame covering all rows before the current row."""


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def string_literal(value: str) -> str:
    """Quote a string as a SQL literal. Also escapes ``$`` to prevent Spark's ``${...}`` variable substitution."""
    escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
    return f"'{escaped}'"


def string_literal_list(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(string_literal(value) for value in values)


def date_literal_list(dates: Iterable[date]) -> str:
    """Format dates as sorted, comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(f"DATE '{day}'" for day in sorted(dates))


def date_in_predicate(column: str, dates: Iterable[date]) -> str:
    """Build an ``IN`` predicate from date literals, which enables partition pruning and row group skipping."""
    literals = date_literal_list(dates)
    return f"{column} IN ({literals})" if literals else "false"


def key_text(key_columns: Iterable[str]) -> str:
    """Concatenate key columns into a pipe-delimited string, such as ``2024-02-09|7``."""
    cast_exprs = ", ".join(f"CAST({column} AS STRING)" for column in key_columns)
    return f"concat_ws('|', {cast_exprs})"


def row_hash(columns: Iterable[str], seed: int = 0) -> str:
    """Build a 64-bit hash of the columns. ``xxhash64`` skips nulls, so a null flag is also hashed for each column."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return f"xxhash64({seed}, {hash_inputs})"


def schema_ddl(columns: Columns) -> str:
    """Format columns as a DDL string for ``CREATE TABLE`` or ``DataFrameReader.schema``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can recognize as empty."""
    null_exprs = {
        name: f"CAST(NULL AS {sql_type})" for name, sql_type in columns.items()
    }
    return spark.range(1).select(*named_columns(**null_exprs)).filter("false")
