"""Export rows as feed files that can be reloaded losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.feeds import Feed
from ledgerdock.functions.sql import named_columns, string_literal
from ledgerdock.operators.ordered import with_group_row_numbers
from ledgerdock.shared_path import SharedPath
from ledgerdock.sources.text_files import assign_line_numbers, scan_text_folders

LINES_PER_PART = 250_000

_LINE_END = "\r\n"
_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "lineSep": _LINE_END,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv_files(
    df: DataFrame, feed: Feed, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write records to a new folder as CSV, partitioned by key date and sorted by key.

    The first column is ``id`` if the target stores one, otherwise a 1-based row number per date. Each part file is a
    complete feed file with a header. A date may be split across tasks at multiples of ``lines_per_part``.
    """
    date_column = feed.key_date
    numbered_df = with_group_row_numbers(
        df, [date_column], [name for name in feed.key if name != date_column], "line_no"
    )
    partitioned_df = numbered_df.repartitionByRange(
        date_column, F.expr(f"(line_no - 1) div {lines_per_part}")
    )
    field_columns = [
        F.expr(field.type.spell(field.name)).alias(field.name.upper())
        for field in feed.fields
    ]
    index_column = F.col("id" if feed.keeps_row_number else "line_no").alias("")
    sorted_df = partitioned_df.sortWithinPartitions(date_column, "line_no").select(
        F.col(date_column).alias("date"), index_column, *field_columns
    )
    sorted_df.write.partitionBy("date").csv(folder, **_CSV_OPTIONS)

    # Spark omits partition columns from the data files, so partition by an alias and rename the folders afterwards.
    root = SharedPath(df.sparkSession, folder)
    for name in root.child_names():
        if name.startswith("date="):
            root.child(name).move_to(root.child(name.replace("date", date_column)))


def read_exported_lines(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Read exported files as lines with the key date, a 0-based ``line_no`` per date, and ``line_text``."""
    date_column = feed.key_date
    lines = assign_line_numbers(
        scan_text_folders(spark, folder, {date_column: "date"}, _LINE_END), date_column
    ).rows
    return lines.selectExpr(date_column, "line_no - 1 AS line_no", "line_text")


def format_csv_lines(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Format raw rows as CSV lines for `write_text_files`. Headers have a null ``line_no`` so they sort first.

    Line breaks inside a field are written as CRLF. Readers strip the added CR, which preserves any CR in the data.
    """

    def format_field(name: str) -> str:
        quoted = rf"""'"' || replace(replace({name}, '"', '""'), '\n', '\r\n') || '"'"""
        return rf"""if({name} RLIKE '[;"\r\n]', {quoted}, nvl({name}, ''))"""

    header = string_literal(";".join(["", *feed.field_names]).upper())
    record = f"concat_ws(';', string(row_no), {', '.join(map(format_field, feed.field_names))})"
    headers = (
        raw_df.select("file_id")
        .distinct()
        .select("*", *named_columns(line_no="bigint(NULL)", line_text=header))
    )
    return headers.unionByName(
        raw_df.select("file_id", *named_columns(line_no="row_no", line_text=record))
    )
