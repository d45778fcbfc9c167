"""Parse the numbered lines of ``;``-delimited files into records and headers.

Spark's CSV reader applies one header to all files, skips whitespace-only lines, and cannot split a
file across tasks in multiline mode. Parsing lines directly avoids all three limitations.

Lines have ``line_no``, ``line_text`` and the file key columns. Records have
``record_text``, ``fields``, ``line_count`` and ``malformed`` instead of ``line_text``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.field_types import matches_fully
from ledgerdock.functions.sql import named_columns, string_literal
from ledgerdock.limits import MAX_GATHERED_RECORD_BYTES
from ledgerdock.operators.dedupe import dedupe_by_key
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.merge import union_all
from ledgerdock.operators.ordered import with_preceding_aggregates
from ledgerdock.scratch import Materialized, materialize

# Slice as binary to avoid the cost of counting characters.
_WITHOUT_CR = r"string(left(binary(line_text), octet_length(line_text) - int(endswith(line_text, '\r'))))"
_QUOTE_PARITY = (
    """((octet_length(line_text) - octet_length(replace(line_text, '"'))) & 1)"""
)
_OPEN_FIELD = '"(?:[^"]++|"")*+'


class Quoting(Enum):
    """Double-quote handling modes. Each value is a regex that matches one field."""

    STRICT = f'(?:{_OPEN_FIELD}"|[^";]*+)'
    """Quotes may only enclose whole fields, and are escaped inside them by doubling."""

    LENIENT = f'(?:{_OPEN_FIELD}"|(?!"))[^;]*+'
    """Only a quote at the start of a field opens quoting. Unquoted text is literal, even after a closing quote."""

    def is_sound(self, text: str) -> str:
        """Return a SQL predicate that checks ``text`` is valid UTF-8 and correctly quoted for this mode."""
        has_valid_quoting = matches_fully(text, f"{self.value}(?:;{self.value})*+")
        return f"""(is_valid_utf8({text}) AND (NOT contains({text}, '"') OR {has_valid_quoting}))"""

    def fields_of(self, text: str) -> str:
        """Return a SQL expression that splits well-formed ``text`` into unquoted fields."""
        if self is Quoting.STRICT:
            unquoted = """replace(substr(f, 2, length(f) - 2), '""', '"')"""
        else:
            pattern = """r'(?s)"((?:[^"]++|"")*+)"(.*)'"""
            unquoted = f"""replace(regexp_extract(f, {pattern}, 1), '""', '"') || regexp_extract(f, {pattern}, 2)"""
        return f"""
            if(contains({text}, '"'),
               transform(regexp_extract_all({text} || ';', r'({self.value});', 1),
                         f -> if(startswith(f, '"'), {unquoted}, f)),
               split({text}, ';'))"""

    @property
    def opens_quote(self) -> str:
        """A SQL predicate for whether a ``line_text`` that starts a record ends inside quotes."""
        return (
            f"{_QUOTE_PARITY} = 1"
            if self is Quoting.STRICT
            else _ends_in_open_field("line_text")
        )


@dataclass(frozen=True)
class Records:
    """Records parsed from a set of files.

    Attributes:
        rows: One row per record. Malformed or oversized multiline records have null text and fields.
        loose_lines: The unmerged lines of those records, or None if there can be none. Each has its record's
            ``first_line`` and ``malformed`` flag and, unless malformed, the full or partial ``fields`` on that line.
    """

    rows: DataFrame
    loose_lines: DataFrame | None = None
    long_records: int = 0


def parse_unquoted_records(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Parse one record per line, splitting on every ``;`` and treating quotes as literal characters."""
    return lines.selectExpr(
        *file_key,
        "line_no",
        "1 AS line_count",
        "NOT is_valid_utf8(line_text) AS malformed",
        f"{_WITHOUT_CR} AS record_text",
    ).selectExpr("*", "split(record_text, ';') AS fields")


def parse_single_line_records(
    lines: DataFrame, file_key: Sequence[str], quoting: Quoting
) -> DataFrame:
    """Parse lines that have no unclosed quote, using the same rules as `parse_quoted_records`."""
    is_malformed = F.expr(f"NOT {quoting.is_sound('record_text')}")
    return _with_fields(
        parse_unquoted_records(lines, file_key).withColumn("malformed", is_malformed),
        quoting,
    )


def parse_quoted_records(
    lines: DataFrame, file_key: Sequence[str], quoting: Quoting = Quoting.STRICT
) -> Records:
    """Parse records whose double-quoted fields may contain ``;``, ``""`` and line breaks.

    A record ends at the first line break outside quotes. A record that violates ``quoting`` is ``malformed`` and
    has no fields. Lines consumed by an unmatched quote, possibly the rest of the file, are never merged into one row.

    Only files in which some line has an unclosed quote are shuffled.
    """
    multiline_files = materialize(
        lines.filter(quoting.opens_quote).select(*file_key).distinct()
    )
    if not multiline_files.row_count:
        return Records(parse_single_line_records(lines, file_key, quoting))
    fast_path_records = parse_single_line_records(
        lookup_join(lines, multiline_files, file_key, "left_anti"), file_key, quoting
    )
    assigned_lines = materialize(
        _assign_lines_to_records(
            lookup_join(lines, multiline_files, file_key, "left_semi"),
            file_key,
            quoting,
        )
    ).rows

    record_key = [*file_key, "first_line"]
    single_lines = assigned_lines.filter("NOT spans_lines")
    fragments = assigned_lines.filter("spans_lines")
    single_lines = single_lines.selectExpr(
        *record_key, "1 AS line_count", "malformed", "text AS record_text"
    )
    aggregates = named_columns(
        line_count="int(count(*))",
        malformed="bool_or(malformed) OR bool_and(ends_inside)",
        is_long=f"sum(octet_length(text) + 1) > {MAX_GATHERED_RECORD_BYTES.of(lines.sparkSession)}",
    )
    record_stats = materialize(
        fragments.groupBy(*record_key).agg(*aggregates),
        long="count_if(is_long AND NOT malformed)",
    )
    fragments_with_stats = lookup_join(
        fragments.drop("malformed"), record_stats, record_key, "inner"
    )
    sorted_texts = "array_sort(collect_list(struct(line_no, text))).text"
    merged_records = (
        fragments_with_stats.filter("NOT (malformed OR is_long)")
        .groupBy(*record_key, "line_count", "malformed")
        .agg(*named_columns(record_text=rf"array_join({sorted_texts}, '\n')"))
    )
    records = union_all(
        [
            single_lines,
            merged_records,
            record_stats.rows.filter("malformed OR is_long").drop("is_long"),
        ]
    )
    content_exprs = (
        "text AS line_text",
        f"if(malformed, NULL, {quoting.fields_of('completed')}) AS fields",
    )
    return Records(
        fast_path_records.unionByName(
            _with_fields(records.withColumnRenamed("first_line", "line_no"), quoting)
        ),
        fragments_with_stats.filter("malformed OR is_long").selectExpr(
            *record_key, "line_no", "malformed", *content_exprs
        ),
        record_stats.measures["long"],
    )


def _with_fields(records: DataFrame, quoting: Quoting) -> DataFrame:
    return records.withColumn(
        "fields", F.expr(f"if(malformed, NULL, {quoting.fields_of('record_text')})")
    )


def _ends_in_open_field(text: str) -> str:
    closed_field = f'(?:{_OPEN_FIELD}"|(?!"))[^;]*+;'
    return f"""(contains({text}, '"') AND {matches_fully(text, f"(?:{closed_field})*+{_OPEN_FIELD}")})"""


def _assign_lines_to_records(
    lines: DataFrame, file_key: Sequence[str], quoting: Quoting
) -> DataFrame:
    """Assign each line to its record and validate the line's own quoting.

    Lines flagged ``odd`` alternately open and close quoted text. A line therefore starts inside quotes
    if an odd number of flagged lines precede it, in which case the last of them starts its record.
    """
    is_strict = quoting is Quoting.STRICT
    flagged_lines = (
        lines.selectExpr("*", f"{_QUOTE_PARITY} AS odd")
        if is_strict
        else _with_quote_transitions(lines, file_key)
    )
    lines_with_state = with_preceding_aggregates(
        flagged_lines.selectExpr(*file_key, "line_no", f"{_WITHOUT_CR} AS text", "odd"),
        file_key,
        "line_no",
        sums={"odd_lines": "odd"},
        maxima={"last_odd_line": "if(odd = 1, line_no, NULL)"},
    ).selectExpr(
        "*",
        "(odd_lines & 1) = 1 AS starts_inside",
        "((odd_lines + odd) & 1) = 1 AS ends_inside",
    )
    balanced_text = (
        """concat(if(starts_inside, '"', ''), text, if(ends_inside, '"', ''))"""
    )
    return lines_with_state.selectExpr(
        *file_key,
        "line_no",
        "text",
        "ends_inside",
        "starts_inside OR ends_inside AS spans_lines",
        f"if(starts_inside OR ends_inside, {balanced_text}, NULL) AS completed",
        "if(starts_inside, last_odd_line, line_no) AS first_line",
        f"NOT {quoting.is_sound(balanced_text)} AS malformed",
    )


def _with_quote_transitions(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Flag lines that open or close quoted text as ``odd``, for use when quote parity is not enough.

    Each line is evaluated twice, starting outside and inside quotes. If both end in the same state, the line
    resets the state; otherwise it preserves or flips it. A line's state is derived from the last reset and
    the number of flips since.
    """
    end_states = named_columns(
        from_outside=f"int({_ends_in_open_field('line_text')})",
        from_inside=f"""int({_ends_in_open_field("concat(chr(34), line_text)")})""",
    )
    flips = {"flips": "int(from_outside > from_inside)"}
    lines_with_flips = materialize(
        with_preceding_aggregates(
            lines.select("*", *end_states), file_key, "line_no", sums=flips
        )
    ).rows
    resets = {
        "settled": "if(from_outside = from_inside, 2 * line_no + ((from_outside + flips) & 1), NULL)"
    }
    transition_expr = (
        "if(((nvl(settled, 0) + flips) & 1) = 1, 1 - from_inside, from_outside) AS odd"
    )
    return with_preceding_aggregates(
        lines_with_flips, file_key, "line_no", maxima=resets
    ).selectExpr(*lines.columns, transition_expr)


def get_header_candidates(records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each file's first non-empty record, or its first record if all are empty.

    Only line numbers are aggregated, to avoid shuffling the text.
    """
    header_line_expr = "nvl(min(if(record_text <=> '', NULL, line_no)), min(line_no))"
    header_positions = materialize(
        records.groupBy(*file_key).agg(*named_columns(line_no=header_line_expr))
    )
    return records.join(header_positions.join_side, [*file_key, "line_no"], "left_semi")


def parse_headers(header_candidates: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Parse each file's first non-empty candidate record into ``header_line``, ``width`` and ``names``.

    The first field is always treated as the row number column. ``names`` holds the remaining fields,
    lowercased, and is empty if the header is missing or malformed.
    """
    headers = dedupe_by_key(header_candidates, file_key, "record_text <=> '', line_no")
    return headers.selectExpr(
        *file_key,
        "line_no AS header_line",
        "array_size(fields) AS width",
        "nvl(transform(slice(fields, 2, array_size(fields)), name -> lower(name)), array()) AS names",
    )


def compare_header_names(expected_names: str) -> list[Column]:
    """Return columns describing how a header's ``names`` differ from the SQL array ``expected_names``."""
    return named_columns(
        missing_names=f"array_join(array_except({expected_names}, names), ',')",
        unknown_names=f"array_size(array_except(names, {expected_names}))",
        doubled_names="array_size(array_distinct(filter(names, (name, i) -> array_position(names, name) <= i)))",
        verdict=f"""CASE WHEN names = {expected_names} THEN 'exact'
                         WHEN sort_array(names) = sort_array({expected_names}) THEN 'reordered'
                         ELSE 'rejected' END""",
    )


def get_field_positions(field_names: Sequence[str]) -> list[Column]:
    """Return each field's first position in the header, or null if absent, for `extract_named_fields`."""
    return named_columns(
        **{
            f"_{name}_at": f"nullif(int(array_position(names, {string_literal(name)})), 0)"
            for name in field_names
        }
    )


def get_data_records(
    records: DataFrame, file_headers: Materialized, file_key: Sequence[str]
) -> DataFrame:
    """Return the non-empty records after each file's header, joined with that header's columns."""
    joined = lookup_join(records, file_headers, file_key, "inner")
    return joined.filter("line_no > header_line AND NOT record_text <=> ''")


def extract_named_fields(
    records: Records,
    file_headers: Materialized,
    file_key: Sequence[str],
    field_names: Sequence[str],
) -> DataFrame:
    """Return the rows of `get_data_records` with ``field_count``, ``leading_field`` and one column per field name.

    ``file_headers`` must include the `get_field_positions` columns. A field is null if it is missing from the
    header or the record is too short or malformed. For oversized records, only the requested fields are assembled.
    """
    positions = {"leading_field": "0"} | {name: f"_{name}_at" for name in field_names}
    rows = get_data_records(records.rows, file_headers, file_key)
    field_columns = named_columns(
        field_count="array_size(fields)",
        **{name: f"get(fields, {pos})" for name, pos in positions.items()},
    )
    if not records.long_records:
        return rows.select("*", *field_columns)

    record_key = [*file_key, "first_line"]
    is_long = "fields IS NULL AND NOT malformed"
    lines = records.loose_lines.filter("NOT malformed")
    lines = with_preceding_aggregates(
        lines, record_key, "line_no", sums={"passed": "size(fields) - 1"}
    )
    fragments = lookup_join(lines, file_headers, file_key, "inner").selectExpr(
        "*", "posexplode(fields) AS (place, part)"
    )

    def assemble_field(position: str) -> str:
        field_parts = f"collect_list(if(passed + place = {position}, struct(line_no, part), NULL))"
        return rf"if(size({field_parts}) > 0, array_join(array_sort({field_parts}).part, '\n'), NULL)"

    aggregates = named_columns(
        field_count="int(max(passed + place) + 1)",
        **{name: assemble_field(pos) for name, pos in positions.items()},
    )
    long_records = (
        fragments.groupBy(*record_key)
        .agg(*aggregates)
        .withColumnRenamed("first_line", "line_no")
    )
    regular_records = rows.filter(f"NOT ({is_long})").select("*", *field_columns)
    return regular_records.unionByName(
        rows.filter(is_long).join(long_records, [*file_key, "line_no"])
    )
