"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(16,8)": pa.decimal128(16, 8),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(38,2)": pa.decimal128(38, 2),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the given SQL types."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def frame(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows with the given SQL types."""
    return spark.createDataFrame(to_arrow_table(columns, rows))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_duckdb_query(table_dir: Path, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``table_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in table_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a query before execution."""
    return df._jdf.queryExecution().sparkPlan().toString()


@contextmanager
def watching_writes(see: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``see`` with every DataFrame that is about to be written, in any thread."""
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        see(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_spy)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final AQE physical plan. The query must contain a shuffle or join."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
