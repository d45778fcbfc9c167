"""Read and write text files in parallel as numbered lines.

A logical file is either a plain file or a folder of part files concatenated in name order. Large files
are written as parts to avoid a single-task bottleneck. Parts named ``*.csv`` may each repeat the file's
header line, which is returned only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.sql import Columns, empty_dataframe, schema_ddl
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.ordered import compute_segment_offsets
from ledgerdock.scratch import Materialized, materialize
from ledgerdock.shared_path import SharedPath

_SCAN_EXPRS = (
    "value AS line_text",
    "_metadata.file_name AS part",
    "_metadata.file_block_start AS split",
)
_SCANNED_COLUMNS: Columns = {"line_text": "string", "part": "string", "split": "bigint"}


@dataclass(frozen=True)
class Lines:
    """Numbered lines from a set of files, with metadata collected during the scan.

    Attributes:
        rows: The file key column, ``line_no`` and ``line_text``.
        leading: Header candidates, if known: a small subset of the rows that includes each file's first
            non-empty line, or its first line if all are empty.
        has_quotes: False if no line contains a double quote.
    """

    rows: DataFrame
    leading: DataFrame | None = None
    has_quotes: bool = True

    def of_files(self, files: Materialized) -> Lines:
        """Return the lines whose ``file_id`` is in ``files``."""
        header_candidates = (
            None
            if self.leading is None
            else lookup_join(self.leading, files, ["file_id"], "left_semi")
        )
        return Lines(
            lookup_join(self.rows, files, ["file_id"], "left_semi"),
            header_candidates,
            self.has_quotes,
        )


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` to a new folder, partitioned by ``file_id`` and sorted by ``line_no``."""
    sorted_lines = lines.repartitionByRange("file_id", "line_no").sortWithinPartitions(
        "file_id", "line_no"
    )
    sorted_lines.select("file_id", "line_text").write.partitionBy("file_id").text(
        folder
    )


def list_text_files(
    spark: SparkSession, folder: str, partition_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """List each file's partition values from nested ``column=N`` folders, including empty files that scans miss."""
    listing = F.lit(SharedPath(spark, folder).listing(len(partition_columns)))
    pattern = "".join(f"/{name}=(-?[0-9]+)" for name in partition_columns)
    partition_paths = F.explode(
        F.regexp_extract_all(listing, F.lit(rf"{pattern}(?=\x00|\z)"), 0)
    ).alias("place")
    partition_values = (
        F.regexp_extract("place", pattern, group).cast("bigint").alias(name)
        for group, name in enumerate(partition_columns, 1)
    )
    return spark.range(1).select(partition_paths).select(*partition_values)


def read_text_file(spark: SparkSession, path: str, file_id: int) -> Lines:
    """Read one file as numbered lines tagged with ``file_id``."""
    return assign_line_numbers(
        spark.read.text(path, lineSep="\n").selectExpr(
            *_SCAN_EXPRS, f"{file_id}L AS file_id"
        )
    )


def scan_text_folders(
    spark: SparkSession, folder: str, partition_columns: Columns, line_separator: str
) -> DataFrame:
    """Read the lines in a partitioned folder, with each line's part file name and input split offset."""
    reader = spark.read.schema(f"value string, {schema_ddl(partition_columns)}")
    try:
        if any("=" in name for name in SharedPath(spark, folder).child_names()):
            return reader.text(folder, lineSep=line_separator).selectExpr(
                *_SCAN_EXPRS, *partition_columns
            )
    except AnalysisException as error:
        # If all folders are empty, Spark discovers no partitions and treats the partition columns as data columns.
        if error.getCondition() != "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE":
            raise
    return empty_dataframe(spark, {**_SCANNED_COLUMNS, **partition_columns})


def assign_line_numbers(
    scanned_lines: DataFrame, file_column: str = "file_id"
) -> Lines:
    """Assign 1-based line numbers per value of ``file_column``, without shuffling the lines.

    A task reads an input split in order and can number its lines, but does not know the line counts of
    earlier splits. The text is read once and materialized, and the offsets are computed from per-split counts.
    """
    indexed_lines = scanned_lines.selectExpr(
        "*", "length(part) AS name_length", "monotonically_increasing_id() AS counter"
    )
    materialized = materialize(
        indexed_lines, has_quotes="""any(contains(line_text, '"'))"""
    )
    split_key = ["name_length", "part", "split"]
    segments = compute_segment_offsets(
        materialized.rows,
        [file_column],
        split_key,
        "counter",
        first_line="min(counter)",
        first_text=r"nvl(min(if(line_text IN ('', '\r'), NULL, counter)), min(counter))",
        heading="min_by(if(split = 0 AND endswith(part, '.csv'), xxhash64(line_text), NULL), counter)",
    )
    window = f"OVER (PARTITION BY {file_column} ORDER BY {', '.join(split_key)})"
    has_repeated_header = f"(heading = first(heading) {window} AND count(*) {window} > 1) IS TRUE AS repeats"
    skip_header_exprs = (
        "if(repeats, first_line, -1) AS repeated",
        f"_shift - count_if(repeats) {window} AS _shift",
    )
    offsets = (
        segments.select("*", has_repeated_header)
        .select(file_column, *split_key, "first_text", *skip_header_exprs)
        .join_side
    )

    def apply_offsets(df: DataFrame) -> DataFrame:
        return df.filter("counter != repeated").selectExpr(
            file_column, "counter + _shift AS line_no", "line_text"
        )

    return Lines(
        rows=apply_offsets(materialized.rows.join(offsets, [file_column, *split_key])),
        leading=apply_offsets(
            materialized.rows.join(
                offsets.selectExpr("first_text AS counter", "repeated", "_shift"),
                "counter",
            )
        ),
        has_quotes=bool(materialized.measures["has_quotes"]),
    )
