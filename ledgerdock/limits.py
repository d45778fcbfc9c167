"""Size thresholds that select execution strategies. Each is configurable per session, and none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer threshold that can be overridden with the Spark config key ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# A join side is broadcast only if its measured row count and Parquet size are both within these limits.
MAX_BROADCAST_ROWS = ConfigurableLimit("spark.ledgerdock.maxBroadcastRows", 1_000_000)
MAX_BROADCAST_BYTES = ConfigurableLimit(
    "spark.ledgerdock.maxBroadcastBytes", 32 * 1024 * 1024
)

# Number of rows each task writes to a date-partitioned table.
ROWS_PER_TASK = ConfigurableLimit("spark.ledgerdock.rowsPerTask", 2_000_000)

# Multiline CSV records above this size are never reassembled in one task. Their fields can still be read individually.
MAX_GATHERED_RECORD_BYTES = ConfigurableLimit(
    "spark.ledgerdock.maxGatheredRecordBytes", 1024 * 1024
)

# A key with more rows than this is a hot key, and its rows must be reduced map-side before the shuffle.
MAX_ROWS_PER_KEY = ConfigurableLimit("spark.ledgerdock.maxRowsPerKey", 10_000)
