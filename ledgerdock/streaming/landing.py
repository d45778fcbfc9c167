"""Streaming reads from Parquet landing folders, and shared helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerdock.functions.sql import Columns, schema_ddl
from ledgerdock.operators.ordered import share_number
from ledgerdock.scratch import create_scratch_folder, scratch_scope
from ledgerdock.shared_path import SharedPath
from ledgerdock.storage.warehouse import Warehouse

# Number of snapshots of a streaming result to retain, for readers still using an older version.
VERSIONS_KEPT = 10


def read_landing_stream(
    spark: SparkSession, folder: str, columns: Columns, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that store their output and checkpoints in a warehouse.

    A query restarted with the same name resumes from its checkpoint.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the query
            processes all available data and then stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def writer(self, name: str, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``rows`` with the checkpoint location and trigger configured."""
        writer = rows.writeStream.option(
            "checkpointLocation", f"{self.warehouse.root}/_streams/{name}"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def for_each_batch(
        self, name: str, rows: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to ``batch_fn``, which must be idempotent."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_fn(batch_df, batch_id)

        return (
            self.writer(name, rows)
            .outputMode("update")
            .foreachBatch(process_batch_with_cleanup)
            .start()
        )


def replay(
    start: Callable[..., Sequence[StreamingQuery]],
    tables: Sequence[DataFrame],
    order: str,
    num_batches: int = 3,
) -> None:
    """Replay stored tables through a streaming job, for a backfill or a dry run.

    The tables are split into roughly equal batches by the numeric column ``order``. After each batch lands,
    ``start`` is called with one stream per table, and the queries it returns run to completion. Every
    batch after the first therefore also restarts from the checkpoints.
    """
    spark = tables[0].sparkSession
    folders = [create_scratch_folder(spark, "replay") for _ in tables]
    for df, folder in zip(tables, folders):
        batched_df = df.selectExpr(
            "*", f"{share_number(df, order, num_batches)} AS batch"
        )
        batched_df.write.partitionBy("batch").parquet(f"{folder}/waiting")
        SharedPath(spark, f"{folder}/landed").make_folder()
    streams = [
        read_landing_stream(spark, f"{folder}/landed", dict(df.dtypes))
        for df, folder in zip(tables, folders)
    ]

    for batch_index in range(num_batches):
        for folder in folders:
            pending_path = SharedPath(spark, f"{folder}/waiting/batch={batch_index}")
            if pending_path.exists():
                pending_path.move_to(
                    SharedPath(spark, f"{folder}/landed/{batch_index}")
                )
        _await_all(start(*streams))


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
