"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and records its size.
The size determines whether it can be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns
from ledgerdock.limits import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from ledgerdock.shared_path import SharedPath

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release scratch space allocated in this context on exit. Results stored there cannot be read afterwards."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing `scratch_scope` exits. No-op outside a scope."""
    if (exit_stack := _scope.get()) is not None:
        exit_stack.callback(callback)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It lasts until the `scratch_scope` or the application ends."""
    scratch_dir = SharedPath(
        spark, f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scratch_dir.delete_at_exit()
    register_cleanup(scratch_dir.delete)
    return scratch_dir.absolute()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a per-process fallback checkpoint directory for local mode, without changing the session config."""
    return Path(tempfile.mkdtemp(prefix="ledgerdock-")).as_uri()


@dataclass(frozen=True)
class Materialized:
    """A DataFrame written to shared storage, with its size and any additional metrics in ``measures``."""

    rows: DataFrame
    row_count: int
    byte_count: int
    measures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the row count and byte size are within the broadcast thresholds."""
        spark = self.rows.sparkSession
        return self.row_count <= MAX_BROADCAST_ROWS.of(
            spark
        ) and self.byte_count <= MAX_BROADCAST_BYTES.of(spark)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if small enough. See `operators.lookup` for skewed fact tables."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def select(self, *expressions: str, where: str = "true") -> Materialized:
        """Filter and project the rows, keeping the original size as an upper bound."""
        return replace(self, rows=self.rows.filter(where).selectExpr(*expressions))


def materialize(rows: DataFrame, **measures: str) -> Materialized:
    """Compute ``rows`` once and write them to scratch space. ``measures`` are SQL aggregates observed during the write."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "result")
    observation = Observation()
    writer = rows.observe(
        observation, *named_columns(row_count="count(*)", **measures)
    ).write.mode("append")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        scratch_dir
    )
    metrics = observation.get
    return Materialized(
        rows=spark.read.schema(rows.schema).parquet(scratch_dir),
        row_count=metrics.pop("row_count"),
        byte_count=SharedPath(spark, scratch_dir).size_in_bytes(),
        measures=metrics,
    )


def measure_parquet(rows: DataFrame, path: str) -> Materialized:
    """Measure the size of rows already stored as Parquet at ``path``. Only file metadata is read."""
    return Materialized(
        rows, rows.count(), SharedPath(rows.sparkSession, path).size_in_bytes()
    )
