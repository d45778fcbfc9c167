"""End-to-end CLI tests, from files in a landing directory to reports and exports. All records are synthetic."""

from __future__ import annotations

import pytest

from ledgerdock import cli
from ledgerdock.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    EXCHANGE_RATES,
    LEDGER_ACCOUNTS,
    POSTINGS,
)
from ledgerdock.plans.catalog import JOBS
from ledgerdock.session import map_concurrently
from tests.balances import amounts, collect_audit_rows
from tests.support import run_duckdb_query

# Per feed: (row number column header, raw input record, expected stored row).
DAILY_FILES = {
    BALANCES: ("\t", "1;09.01.2018;007;35;120.5", "2018-01-09|7|35|120.50"),
    POSTINGS: ("", "42;09.01.2018;7;8;NA;-3", "42|2018-01-09|7|8|None|-3.00"),
    ACCOUNTS: (
        "   ",
        "1;2018-01-01;2018-01-31;7;99999840700000000001;A;35;810",
        "2018-01-01|2018-01-31|7|99999840700000000001|A|35|810",
    ),
    CURRENCIES: (
        "   ",
        "1;35;2011-09-06;2050-12-31;036;   ",
        "35|2011-09-06|2050-12-31|036|   ",
    ),
    EXCHANGE_RATES: (
        "",
        "5;2018-01-09;;35;44.12345678;036",
        "5|2018-01-09|None|35|44.12345678|036",
    ),
    LEDGER_ACCOUNTS: (
        "",
        "1;Я;Шестнадцать букв;9;Раздел;Часть;999;Группа;99999;Счёт, прочий ;П;1;0;0;0;0;0;0;99998;2014-01-01;;0;;;;;;;",
        "Я|Шестнадцать букв|9|Раздел|Часть|999|Группа|99999|Счёт, прочий |П|1|0|0|0|0|0|0|99998|2014-01-01|None|0"
        + "|None" * 7,
    ),
}


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


@pytest.fixture
def command(warehouse):
    return lambda name, *args: cli.main(
        [name, warehouse.root, *map(str, args), "--prefix", warehouse.prefix]
    )


def test_daily_load_continues_after_missing_file_and_can_be_exported(
    command, warehouse, tmp_path, capsys
):
    def write_feed_file(feed):
        row_number_header, record, _ = DAILY_FILES[feed]
        header = ";".join([row_number_header, *feed.field_names]).upper()
        (tmp_path / f"{feed.name}.csv").write_bytes(f"{header}\r\n{record}".encode())

    for feed in DAILY_FILES.keys() - {POSTINGS}:
        write_feed_file(feed)
    assert command("load", "--landing", tmp_path) == 1
    assert "ft_posting_f.csv is missing" in capsys.readouterr().err
    assert amounts(warehouse) == [(7, "120.50")]
    assert (
        command(
            "load", "--landing", tmp_path, "--feed", POSTINGS.name, "--record-failures"
        )
        == 0
    )

    write_feed_file(POSTINGS)
    assert command("load", "--landing", tmp_path, "--feed", POSTINGS.name) == 0
    for feed, (_, _, expected_row) in DAILY_FILES.items():
        assert ["|".join(map(str, row)) for row in warehouse.read(feed).collect()] == [
            expected_row
        ]
    assert (
        sorted(collect_audit_rows(warehouse, "status"))
        == [("loaded",)] * 6 + [("missing",)] * 2
    )

    assert command("export", BALANCES.name, tmp_path / "out") == 0
    (export_path,) = tmp_path.glob("out/*/part-*")
    assert (
        export_path.read_bytes()
        == b";ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\r\n1;09.01.2018;7;35;120.50\r\n"
    )


def test_archive_loads_incrementally_and_cannot_be_mixed_with_landing_loads(
    command, warehouse, tmp_path, capsys
):
    def write_balance_file(relative_path, amount):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_text(
            f";ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n1;09.01.2018;7;35;{amount}\n"
        )

    archive_args = "load", "--archive", tmp_path / "in", "--feed", BALANCES.name
    for file_id in (1, 2):
        write_balance_file(f"in/{BALANCES.name}/file_id={file_id}/a.csv", file_id)
        assert command(*archive_args) == 0
        # This .gz file contains plain text, so any scan that opens it will fail.
        write_balance_file(f"in/{BALANCES.name}/file_id={file_id}/b.csv.gz", 0)
    assert command(*archive_args) == 0
    assert collect_audit_rows(warehouse, "file_id") == [(1,), (2,)]

    write_balance_file(f"{BALANCES.name}.csv", 3)
    assert (
        command(
            "load", "--landing", tmp_path, "--feed", BALANCES.name, "--record-failures"
        )
        == 1
    )
    assert (
        "ranked by file ids from the sender, not from the clock"
        in capsys.readouterr().err
    )
    assert amounts(warehouse) == [(7, "2.00")]


def test_all_reports_run_on_loaded_warehouse(spark, command, table_folders, tmp_path):
    assert command("create", "--history", table_folders["odd"]) == 0
    assert command("load", "--tables", table_folders["odd"], "--record-failures") == 0

    def count_report_rows(name):
        assert command("report", name, "--output", tmp_path / name) == 0
        return name, spark.read.parquet(str(tmp_path / name)).count()

    assert [
        name
        for name, row_count in map_concurrently(
            spark, count_report_rows, list(cli.REPORTS)
        )
        if not row_count
    ] == []


def test_named_jobs_are_listed_and_run(spark, table_folders, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)

    assert (
        cli.main(
            [
                "run",
                "stage_typed_postings",
                str(table_folders["odd"]),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        run_duckdb_query(table_folders["odd"], "FROM ft_posting_f")
    )
