"""Read CSV files as deliveries. Each file is mapped to the feed schema using its own header."""

from __future__ import annotations

import time
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import Feed
from ledgerdock.functions.sql import (
    named_columns,
    empty_dataframe,
    string_literal_list,
    string_literal,
)
from ledgerdock.operators.conform import RECORD_ERROR_COLUMN
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.merge import union_all
from ledgerdock.scratch import materialize
from ledgerdock.shared_path import SharedPath
from ledgerdock.sources import delimited
from ledgerdock.sources.delimited import Quoting, Records
from ledgerdock.sources.delivery import CLOCK_IDS, SENDER_IDS, Delivery
from ledgerdock.sources.text_files import (
    Lines,
    list_text_files,
    assign_line_numbers,
    read_text_file,
    scan_text_folders,
)

_FILE_KEY = ["file_id"]
_NO_HEADER_ERROR = "'the file has no header'"
_HEADER_ERROR = """if(verdict = 'rejected',
    format_string('header lacks [%s], has %d unknown and %d doubled names',
                  missing_names, unknown_names, doubled_names),
    NULL)"""


@dataclass(frozen=True)
class Dialect:
    """Parsing options for a sender's UTF-8, ``;``-delimited files.

    Attributes:
        quoted: If True, double quotes enclose fields. Otherwise they are literal characters.
        allow_ragged: If True, pad short records and truncate long ones. Otherwise they fail the file.
        inner_quotes: If True, quotes in unquoted fields and text after a closing quote are read literally.
            Otherwise they make the record malformed.
    """

    quoted: bool = True
    allow_ragged: bool = True
    inner_quotes: bool = False


@dataclass(frozen=True)
class LandingFolder:
    """A folder containing the latest file for each feed, named ``<feed>.csv``.

    Attributes:
        file_id: Sets the precedence of these files relative to earlier loads. Defaults to the current time in
            microseconds, so they supersede all earlier files. A target cannot mix explicit and timestamp ids.
    """

    spark: SparkSession
    path: str
    dialect: Dialect = Dialect(inner_quotes=True)
    file_id: int | None = None
    _time: int = field(
        default_factory=lambda: time.time_ns() // 1000, init=False, repr=False
    )

    def delivery(self, feed: Feed) -> Delivery:
        """Read the feed's file, or return a delivery that marks it as missing."""
        file_id, id_kind = (
            (self._time, CLOCK_IDS)
            if self.file_id is None
            else (self.file_id, SENDER_IDS)
        )
        delivery = read_csv_file(
            self.spark, f"{self.path}/{feed.name}.csv", feed, file_id, self.dialect
        )
        return replace(delivery, id_kind=delivery.id_kind and id_kind)


@dataclass(frozen=True)
class CsvArchive:
    """A folder containing any number of files per feed, under ``<feed>/file_id=N/``.

    Attributes:
        done: The ``csv_path`` of files to skip, such as the result of `storage.audit.get_processed_paths`.
    """

    spark: SparkSession
    path: str
    dialect: Dialect = Dialect()
    done: DataFrame | None = None

    def folder(self, feed: Feed) -> str:
        """Return the folder containing the feed's files."""
        return f"{self.path.rstrip('/')}/{feed.name}"

    def delivery(self, feed: Feed) -> Delivery:
        """Read the feed's unprocessed files in one scan, pruning partitions below the lowest pending ``file_id``."""
        folder = self.folder(feed)
        csv_path = f"{string_literal(f'{folder}/file_id=')} || file_id"
        listed_files = list_text_files(self.spark, folder).selectExpr(
            "file_id", f"{csv_path} AS csv_path"
        )
        scanned_lines = scan_text_folders(
            self.spark, folder, {"file_id": "bigint"}, "\n"
        )
        if self.done is not None:
            pending = materialize(
                listed_files.join(self.done, "csv_path", "left_anti"),
                first="min(file_id)",
            )
            recent_lines = scanned_lines.filter(
                f"file_id >= {pending.measures['first']}"
                if pending.row_count
                else "false"
            )
            listed_files = pending.rows
            lines = assign_line_numbers(recent_lines).of_files(pending)
        else:
            lines = assign_line_numbers(scanned_lines)
        return with_listed_files(
            parse_csv_lines(lines, feed, self.dialect, folder, csv_path), listed_files
        )


def with_listed_files(delivery: Delivery, listed_files: DataFrame) -> Delivery:
    """Set each file's ``csv_path`` from the listing, and add empty listed files with a missing-header error."""
    files = listed_files.selectExpr("file_id", "csv_path AS listed_path").join(
        delivery.files, "file_id", "full"
    )
    file_columns = named_columns(
        csv_path="nvl(listed_path, csv_path)",
        arrived="true",
        file_fault=f"if(arrived, file_fault, {_NO_HEADER_ERROR})",
    )
    return replace(delivery, files=files.select("file_id", *file_columns))


def read_csv_file(
    spark: SparkSession,
    path: str,
    feed: Feed,
    file_id: int,
    dialect: Dialect = Dialect(),
) -> Delivery:
    """Read a file, or a folder of part files, as a delivery. A missing or empty file yields no rows."""
    location = SharedPath(spark, path)
    arrived = location.exists()
    if arrived and location.size_in_bytes() > 0:
        return parse_csv_lines(
            read_text_file(spark, path, file_id),
            feed,
            dialect,
            path,
            csv_path=string_literal(path),
        )
    file_columns = named_columns(
        file_id=f"{file_id}L",
        csv_path=string_literal(path),
        arrived=str(arrived),
        file_fault=_NO_HEADER_ERROR if arrived else "string(NULL)",
    )
    return Delivery(
        feed,
        empty_dataframe(spark, feed.raw_columns),
        path,
        spark.range(1).select(*file_columns),
        id_kind=None,
    )


def parse_csv_lines(
    lines: Lines, feed: Feed, dialect: Dialect, path: str, csv_path: str
) -> Delivery:
    """Parse lines into a delivery. ``row_no`` is the line number, so the earliest line takes precedence.

    An unparseable record yields one row per line, with the `UNSPLIT_COLUMNS` populated.

    Args:
        csv_path: A SQL expression over ``file_id`` giving the file path to record in the audit trail.
    """
    records, header_candidates = _parse_records_and_header_candidates(lines, dialect)
    headers = materialize(
        delimited.parse_headers(header_candidates, _FILE_KEY)
        .select(
            "*",
            *delimited.compare_header_names(
                f"array({string_literal_list(feed.field_names)})"
            ),
        )
        .select(
            "file_id",
            "header_line",
            "width",
            *named_columns(file_fault=_HEADER_ERROR),
            *delimited.get_field_positions(feed.field_names),
        )
    )

    is_ragged = "false" if dialect.allow_ragged else "field_count != width"
    record_error = f"""CASE WHEN file_fault IS NOT NULL THEN 'bad_header'
                            WHEN malformed THEN 'malformed'
                            WHEN {is_ragged} THEN 'ragged' END"""
    rows = delimited.extract_named_fields(
        records, headers, _FILE_KEY, feed.field_names
    ).selectExpr(
        "file_id",
        "line_no AS row_no",
        *(["leading_field AS id"] if feed.keeps_row_number else []),
        *feed.field_names,
        f"{record_error} AS {RECORD_ERROR_COLUMN}",
        f"nvl2({RECORD_ERROR_COLUMN}, line_no, NULL) AS first_line",
        f"nvl2({RECORD_ERROR_COLUMN}, record_text, NULL) AS line_text",
    )
    if records.loose_lines is not None:
        rows = _expand_malformed_records(rows, records.loose_lines)
    files = headers.rows.selectExpr(
        "file_id", f"{csv_path} AS csv_path", "true AS arrived", "file_fault"
    )
    return Delivery(feed.with_id_field(), rows, path, files)


def _parse_records_and_header_candidates(
    lines: Lines, dialect: Dialect
) -> tuple[Records, DataFrame]:
    """Return all records and a subset that includes each file's header.

    Other files in the delivery affect only the query plan, not a file's parsed result.
    """
    quoting = Quoting.LENIENT if dialect.inner_quotes else Quoting.STRICT

    def parse_each_line(df: DataFrame) -> DataFrame:
        if dialect.quoted:
            return delimited.parse_single_line_records(df, _FILE_KEY, quoting)
        return delimited.parse_unquoted_records(df, _FILE_KEY)

    if dialect.quoted and lines.has_quotes:
        records = delimited.parse_quoted_records(lines.rows, _FILE_KEY, quoting)
    else:
        records = Records(parse_each_line(lines.rows))
    if records.loose_lines is None and lines.leading is not None:
        return records, parse_each_line(lines.leading)
    return records, delimited.get_header_candidates(records.rows, _FILE_KEY)


def _expand_malformed_records(rows: DataFrame, unmerged_lines: DataFrame) -> DataFrame:
    """Replace each invalid record that has no text with one row per source line."""
    has_no_text = "first_line IS NOT NULL AND line_text IS NULL"
    errors = materialize(
        rows.filter(has_no_text).select("file_id", "first_line", RECORD_ERROR_COLUMN)
    )
    lines = unmerged_lines.selectExpr(
        "file_id", "line_no AS row_no", "first_line", "line_text", "malformed"
    )
    invalid_lines = lookup_join(lines, errors, ["file_id", "first_line"]).filter(
        f"malformed OR {RECORD_ERROR_COLUMN} IS NOT NULL"
    )
    error_rows = invalid_lines.drop("malformed").fillna(
        "bad_header", [RECORD_ERROR_COLUMN]
    )
    return union_all([rows.filter(f"NOT ({has_no_text})"), error_rows])
