"""Tests for reading and writing CSV files on disk, using synthetic valid and corrupt data."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import date
from decimal import Decimal

import pytest

from ledgerdock.feeds import BALANCES, POSTINGS, Feed
from ledgerdock.functions.field_types import DATE, INT, Field, Text
from ledgerdock.limits import MAX_GATHERED_RECORD_BYTES
from ledgerdock.loading.quarantine import load_with_quarantine, quarantine_table
from ledgerdock.loading.verdicts import validate_files
from ledgerdock.operators.conform import cast_and_validate, get_valid_rows
from ledgerdock.sources.csv_files import (
    CsvArchive,
    Dialect,
    LandingFolder,
    read_csv_file,
)
from ledgerdock.sources.delimited import Quoting, parse_quoted_records
from ledgerdock.sources.export import export_csv_files, read_exported_lines
from ledgerdock.sources.text_files import read_text_file
from tests.balances import amounts, collect_audit_rows
from tests.support import to_multiset, frame, watching_writes

HEADER = "\t;ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\r\n"
LINES_SCHEMA = {"file_id": "int", "line_no": "bigint", "line_text": "string"}
DAY = date(2018, 1, 9)
NOTES_FEED = Feed(
    "notes",
    (Field("day", DATE), Field("number", INT), Field("note", Text(40))),
    ("day", "number"),
)


@pytest.fixture
def archive(spark, tmp_path):
    def create_archive(files, dialect=Dialect()):
        for file_id, content in enumerate(files):
            folder = tmp_path / BALANCES.name / f"file_id={file_id}"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / "balances.csv").write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return CsvArchive(spark, str(tmp_path), dialect).delivery(BALANCES)

    return create_archive


@pytest.fixture
def tiny_splits(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def collect_valid_rows(files):
    return to_multiset(
        get_valid_rows(files.rows, files.feed).select(*files.feed.columns)
    )


def verdicts(files):
    validation_df = validate_files(files, cast_and_validate(files.rows, files.feed))
    return [
        (row.status, row.reason)
        for row in sorted(validation_df.collect(), key=lambda row: row.file_id)
    ]


def test_each_file_is_parsed_with_its_own_header(archive):
    files = archive(
        [
            HEADER + "1;09.01.2018;1;35;10.5\r\n",
            "\n\n   ;Balance_Out;currency_rk;ACCOUNT_RK;on_date\n\n1;20;36;2;2018-01-09",
            "\ufeff" + HEADER + '1;09.01.2018;3\r\n2;09.01.2018;4;"35";N/A;surplus\r\n',
        ]
    )
    expected = [
        (DAY, 1, 35, Decimal("10.5")),
        (DAY, 2, 36, 20),
        (DAY, 3, None, None),
        (DAY, 4, 35, None),
    ]
    assert collect_valid_rows(files) == to_multiset(expected)


def test_unreadable_files_fail_validation_with_a_reason(archive):
    files = archive(
        [
            HEADER,
            HEADER.replace(";CURRENCY_RK", ""),
            HEADER.replace("\r", ";on_date;EXTRA\r"),
            HEADER + "1;09.01.2018;1;35\r\n",
            HEADER + '\r\n1;09.01.2018;1;3"5"x;1\r\n',
            HEADER.encode() + "Ж;09.01.2018;1;35;1".encode("cp1251"),
            "",
        ],
        Dialect(allow_ragged=False),
    )
    assert verdicts(files) == [
        ("loaded", None),
        (
            "read_failed",
            "header lacks [currency_rk], has 0 unknown and 0 doubled names",
        ),
        ("read_failed", "header lacks [], has 1 unknown and 1 doubled names"),
        ("read_failed", "row 2 has record:ragged"),
        ("read_failed", "row 3 has record:malformed"),
        ("read_failed", "row 2 has record:malformed"),
        ("read_failed", "the file has no header"),
    ]


def test_rows_under_an_invalid_header_are_quarantined(archive, warehouse):
    files = archive(
        [HEADER + "1;09.01.2018;1;35;5\r\n", ";ON_DATE;ACCOUNT_RK\n1;09.01.2018;1\n"]
    )
    load_with_quarantine(warehouse, files)
    assert amounts(warehouse) == [(1, "5.00")]
    assert collect_audit_rows(warehouse, "status", "rows_quarantined") == [
        ("loaded", 0),
        ("read_failed", 1),
    ]


def test_file_validation_is_independent_of_other_files(archive):
    invalid_utf8 = b"\xff" + f"{HEADER}1;09.01.2018;1;35;5".encode()
    (single_file_result,) = verdicts(archive([invalid_utf8]))
    for amount in ('"5"', '"5\n'):
        assert (
            verdicts(archive([invalid_utf8, f"{HEADER}1;09.01.2018;1;35;{amount}"]))[0]
            == single_file_result
        )


def test_every_line_of_a_malformed_record_is_quarantined_with_its_text(
    archive, warehouse
):
    lines = [
        "1;09.01.2018;1;35;5",
        '2;09.01.2018;2;"3"5;5',
        "3;short",
        '4;"09.01.2018',
        "",
        "6;09.01.2018;6;35;5",
    ]
    files = archive(
        [HEADER + "\n".join(lines), f'"{HEADER}{lines[0]}'], Dialect(allow_ragged=False)
    )
    load_with_quarantine(warehouse, files)
    quarantined_df = quarantine_table(warehouse, BALANCES).read()
    assert sorted(
        to_multiset(
            quarantined_df.select(
                "file_id", "row_no", "first_line", "line_text", "reasons"
            )
        )
    ) == [
        (0, 3, 3, lines[1], "record:malformed"),
        (0, 4, 4, lines[2], "record:ragged"),
        *(
            (0, line_no, 5, lines[line_no - 2], "record:malformed")
            for line_no in (5, 6, 7)
        ),
        (1, 1, 1, f'"{HEADER.rstrip()}', "record:bad_header"),
        (1, 2, 1, lines[0], "record:bad_header"),
    ]
    assert collect_audit_rows(warehouse, "rows_written", "rows_quarantined") == [
        (1, 5),
        (0, 2),
    ]


def test_landing_folder_reports_missing_and_empty_files(spark, tmp_path):
    (tmp_path / "ft_posting_f.csv").touch()
    landing = LandingFolder(spark, str(tmp_path))
    assert verdicts(landing.delivery(BALANCES)) == [
        ("missing", f"no file at {tmp_path}/ft_balance_f.csv")
    ]
    assert verdicts(landing.delivery(POSTINGS)) == [
        ("read_failed", "the file has no header")
    ]


def test_reads_compressed_files(spark, tmp_path):
    path = tmp_path / "balances.csv.gz"
    path.write_bytes(gzip.compress(f"{HEADER}1;09.01.2018;1;35;5".encode()))
    assert collect_valid_rows(
        read_csv_file(spark, str(path), BALANCES, file_id=1)
    ) == to_multiset([(DAY, 1, 35, 5)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, tiny_splits):
    lines = [f"line {i}\rstill the same" * (i % 4) for i in range(200)]
    (tmp_path / "long.txt").write_bytes("\n".join(lines).encode())
    numbered_lines = read_text_file(spark, str(tmp_path / "long.txt"), file_id=3)
    assert to_multiset(numbered_lines.rows) == to_multiset(
        (3, line_no, line) for line_no, line in enumerate(lines, 1)
    )


@pytest.mark.parametrize("inner_quotes", [False, True], ids=["strict", "lenient"])
@pytest.mark.parametrize(
    "record_bytes", ["1000", "30"], ids=["gathered whole", "gathered by field"]
)
def test_quoted_fields_from_csv_writer_round_trip_across_splits(
    spark, tmp_path, tiny_splits, settings, inner_quotes, record_bytes
):
    settings({MAX_GATHERED_RECORD_BYTES.name: record_bytes})
    rng = random.Random(3)
    notes = ["".join(rng.choices('aЖ ;"\n', k=rng.randint(1, 30))) for _ in range(120)]
    content = io.StringIO()
    records = [(i, DAY, i, note) for i, note in enumerate(notes)]
    csv.writer(content, delimiter=";").writerows(
        [("", "DAY", "NUMBER", "NOTE"), *records]
    )
    (tmp_path / "notes.csv").write_bytes(content.getvalue().encode())
    landing = LandingFolder(spark, str(tmp_path), Dialect(inner_quotes=inner_quotes))
    assert collect_valid_rows(landing.delivery(NOTES_FEED)) == to_multiset(
        record[1:] for record in records
    )


def test_lenient_quoting_matches_csv_reader_on_embedded_quotes(spark):
    rng = random.Random(4)
    fields = [
        "a",
        "",
        'ООО "Ромашка"',
        '5" disk',
        '"x;y"',
        '"one\ntwo"',
        '"a""\n;b""\n\nc"',
        '"\n"',
    ]
    fields += ['"Ромашка" ООО', '"ООО "Ромашка""', '"x\ny"z"', '""a']
    text = "\n".join(";".join(rng.choices(fields, k=3)) for _ in range(300))
    lines_df = frame(
        spark,
        LINES_SCHEMA,
        [(1, 1_000 * i, line) for i, line in enumerate(text.split("\n"))],
    )
    records = (
        parse_quoted_records(lines_df, ["file_id"], Quoting.LENIENT)
        .rows.orderBy("line_no")
        .collect()
    )
    assert [record.fields for record in records] == list(
        csv.reader(io.StringIO(text), delimiter=";")
    )


def test_parser_materializes_only_files_with_an_open_quote(spark):
    lines = [
        (1, 1, '"a'),
        (1, 2, 'b"'),
        *((2, line_no, '"c;d"') for line_no in range(50)),
    ]
    written_file_ids = []
    with watching_writes(
        lambda df: written_file_ids.extend(df.select("file_id").collect())
    ):
        assert (
            parse_quoted_records(
                frame(spark, LINES_SCHEMA, lines), ["file_id"]
            ).rows.count()
            == 51
        )
    assert set(written_file_ids) == {(1,)}


def test_unclosed_quote_consumes_only_the_rest_of_its_own_file(spark):
    lines = [
        (1, 1, "a;b"),
        (1, 2, 'c;"d'),
        (1, 3, "e;f"),
        (1, 900_000, "g;h"),
        (2, 1, '"i;j";""'),
    ]
    df = parse_quoted_records(frame(spark, LINES_SCHEMA, lines), ["file_id"]).rows
    df = df.selectExpr("line_no", "line_count", "malformed", "string(fields)")
    assert to_multiset(df) == to_multiset(
        [(1, 1, False, "[a, b]"), (2, 3, True, None), (1, 1, False, "[i;j, ]")]
    )


@pytest.mark.parametrize(
    ("feed", "rows"),
    [
        (
            POSTINGS,
            [
                (7, DAY, 1, 2, None, Decimal("-0.05")),
                (7, DAY, 2, 1, Decimal("999999999999999999.99"), 0),
            ],
        ),
        (
            NOTES_FEED,
            [
                (DAY, -1, 'a;"b"\nc '),
                (DAY, 2, "   "),
                (DAY, 3, None),
                (DAY, 4, "036"),
                (DAY, 5, "\\\r"),
            ],
        ),
    ],
    ids=["postings", "quoted text"],
)
def test_export_round_trip_is_lossless(spark, tmp_path, feed, rows):
    export_csv_files(frame(spark, feed.columns, rows), feed, str(tmp_path / "out"))
    assert collect_valid_rows(
        read_csv_file(spark, f"{tmp_path}/out/{feed.key_date}={DAY}", feed, file_id=1)
    ) == to_multiset(rows)


def test_large_partition_is_exported_as_part_files_valid_individually_and_together(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "150",
        }
    )
    rows = [(DAY, 10 * i, None, Decimal("0.5")) for i in range(60, 0, -1)]
    export_csv_files(
        frame(spark, BALANCES.columns, rows),
        BALANCES,
        str(tmp_path / "out"),
        lines_per_part=10,
    )
    partition_dir = tmp_path / "out" / f"on_date={DAY}"
    header = HEADER.strip()
    records = [f"{i};09.01.2018;{10 * i};;0.50" for i in range(1, 61)]

    parts = [
        part.read_bytes().decode().split("\r\n")
        for part in sorted(partition_dir.glob("part-*.csv"))
    ]
    assert len(parts) > 1
    assert {(part[0], part[-1]) for part in parts} == {(header, "")}
    assert [line for part in parts for line in part[1:-1]] == records
    assert spark.read.csv(str(partition_dir), sep=";", header=True).count() == 60
    assert collect_valid_rows(
        read_csv_file(spark, str(partition_dir), BALANCES, file_id=1)
    ) == to_multiset(rows)
    lines_df = read_exported_lines(spark, BALANCES, str(tmp_path / "out"))
    assert to_multiset(lines_df) == to_multiset(
        (DAY, line_no, line) for line_no, line in enumerate([header, *records])
    )
