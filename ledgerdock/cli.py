"""The command line: create, load, inspect and export a warehouse, or run a named job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    EXCHANGE_RATES,
    FEEDS,
    LEDGER_ACCOUNTS,
    POSTINGS,
    Feed,
)
from ledgerdock.loading.loader import LoadError, LoadOptions, load_all
from ledgerdock.loading.new_files import load_new_files
from ledgerdock.loading.takeover import bootstrap_audit_trail
from ledgerdock.loading.verdicts import Strictness
from ledgerdock.monitoring import audit_trail
from ledgerdock.operators.merge import union_all
from ledgerdock.plans.catalog import JOBS
from ledgerdock.plans.history import create_tables_with_history
from ledgerdock.quality import accounts, bookings
from ledgerdock.quality.constraints import count_constraint_violations
from ledgerdock.reports import positions, turnover
from ledgerdock.scratch import scratch_scope
from ledgerdock.session import build_session
from ledgerdock.sources.csv_files import CsvArchive, Dialect, LandingFolder
from ledgerdock.sources.delivery import Source
from ledgerdock.sources.export import export_csv_files
from ledgerdock.sources.landing_zone import LandingZone
from ledgerdock.sources.table_folder import TableFolder
from ledgerdock.storage.audit import get_processed_paths
from ledgerdock.storage.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]

ROWS_SHOWN = 50
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _make_target_report(report: Callable[..., DataFrame], *feeds: Feed) -> Report:
    return lambda warehouse: report(*(warehouse.target(feed).read() for feed in feeds))


def _make_audit_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda warehouse: report(warehouse.audit_table().read())


REPORTS: dict[str, Report] = {
    "loads": _make_audit_report(audit_trail.in_local_time),
    "loads-by-day": _make_audit_report(audit_trail.daily_summary),
    "failure-streaks": _make_audit_report(audit_trail.failure_streaks),
    "failure-causes": _make_audit_report(audit_trail.failure_causes),
    "constraints": lambda warehouse: union_all(
        count_constraint_violations(warehouse.read(feed), feed) for feed in FEEDS
    ),
    "orphan-accounts": _make_target_report(
        accounts.orphan_accounts, POSTINGS, BALANCES, ACCOUNTS
    ),
    "unlisted-codes": _make_target_report(
        accounts.unlisted_codes, ACCOUNTS, CURRENCIES, LEDGER_ACCOUNTS
    ),
    "account-periods": _make_target_report(accounts.period_problems, ACCOUNTS),
    "double-bookings": _make_target_report(bookings.double_booked_postings, POSTINGS),
    "unbalanced-postings": _make_target_report(
        bookings.unbalanced_postings, POSTINGS, ACCOUNTS
    ),
    "missing-balances": _make_target_report(
        bookings.missing_closing_balances, ACCOUNTS, BALANCES
    ),
    "unexplained-balances": _make_target_report(
        bookings.unexplained_balances, BALANCES, POSTINGS, ACCOUNTS
    ),
    "turnover-sheet": _make_target_report(
        turnover.turnover_sheet, POSTINGS, BALANCES, ACCOUNTS, EXCHANGE_RATES
    ),
    "currency-positions": _make_target_report(
        positions.currency_positions, BALANCES, ACCOUNTS, EXCHANGE_RATES
    ),
    "chart-rollup": _make_target_report(
        positions.chart_rollup, BALANCES, ACCOUNTS, LEDGER_ACCOUNTS, EXCHANGE_RATES
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a file failed to load or table drift was detected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerdock").setLevel(logging.INFO)
    with scratch_scope():
        return options.command(options)


def _create(options: argparse.Namespace) -> int:
    """Create the namespaces, targets and audit table that are absent."""
    warehouse = _warehouse(options)
    if warehouse.create():
        return 1
    if options.history:
        inputs = TableFolder(warehouse.spark, options.history)
        bootstrap_audit_trail(
            create_tables_with_history(warehouse, inputs, FEEDS), inputs.audit_history()
        )
    return 0


def _load(options: argparse.Namespace) -> int:
    """Load and audit the files of all feeds, or of some."""
    warehouse = _warehouse(options)
    load_options = LoadOptions(
        strictness=Strictness(options.strictness),
        on_error="record" if options.record_failures else "raise",
        retries=options.retries,
        retry_delay_seconds=options.retry_delay,
        preview=options.preview,
    )
    feeds = [feed for feed in FEEDS if not options.feed or feed.name in options.feed]
    try:
        if options.zone:
            landing_zone = LandingZone(
                warehouse.spark, options.zone, _build_dialect(options)
            )
            summary_df = load_new_files(warehouse, landing_zone, load_options, feeds)
        else:
            summary_df = load_all(
                warehouse, _build_source(warehouse, options), load_options, feeds
            )
    except LoadError as error:
        print(error, file=sys.stderr)
        return 1
    summary_df.show(truncate=False)
    return 0


def _report(options: argparse.Namespace) -> int:
    """Check or summarise what a warehouse holds."""
    return _output_result(REPORTS[options.report](_warehouse(options)), options.output)


def _export(options: argparse.Namespace) -> int:
    """Write a target as feed files, one per date."""
    feed = FEEDS_BY_NAME[options.feed]
    export_csv_files(_warehouse(options).read(feed), feed, options.folder)
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run a named job on a folder of input tables."""
    return _output_result(
        JOBS[options.job](_create_session(options), options.tables), options.output
    )


def _jobs(_: argparse.Namespace) -> int:
    """List the named jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(options), options.warehouse, options.prefix)


def _build_dialect(options: argparse.Namespace) -> Dialect:
    return Dialect(
        quoted=not options.no_quotes,
        allow_ragged=not options.refuse_ragged,
        inner_quotes=not options.strict_quotes,
    )


def _build_source(warehouse: Warehouse, options: argparse.Namespace) -> Source:
    dialect = _build_dialect(options)
    if options.landing:
        return LandingFolder(warehouse.spark, options.landing, dialect).delivery
    if options.archive:
        processed_paths = None if options.again else get_processed_paths(warehouse)
        return CsvArchive(
            warehouse.spark, options.archive, dialect, processed_paths
        ).delivery
    return TableFolder(warehouse.spark, options.tables).expected_delivery


def _output_result(result_df: DataFrame, output: str | None) -> int:
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(ROWS_SHOWN, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerdock", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting to override",
    )
    subparsers = parser.add_subparsers(required=True)

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="the warehouse's root folder")
    warehouse_parser.add_argument(
        "--prefix", default="", help="put before the names of the catalog namespaces"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the whole result, instead of showing its first rows",
    )

    def add_command(
        name: str, command: Callable[..., int], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("create", _create, warehouse_parser).add_argument(
        "--history", help="a folder of tables to take over"
    )
    _add_load_arguments(add_command("load", _load, warehouse_parser))
    add_command("report", _report, warehouse_parser, output_parser).add_argument(
        "report", choices=REPORTS
    )
    export_parser = add_command("export", _export, warehouse_parser)
    export_parser.add_argument("feed", choices=FEEDS_BY_NAME)
    export_parser.add_argument("folder", help="a new folder for the files")
    run_parser = add_command("run", _run, output_parser)
    run_parser.add_argument(
        "job",
        choices=JOBS,
        metavar="job",
        help="one of those that the command 'jobs' lists",
    )
    run_parser.add_argument(
        "tables", help="a folder with one NAME.parquet per input table"
    )
    add_command("jobs", _jobs)
    return parser


def _add_load_arguments(load: argparse.ArgumentParser) -> None:
    defaults = LoadOptions()
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="a folder with the latest file of each feed, as FEED.csv"
    )
    source_group.add_argument(
        "--archive",
        help="a folder with any number of files of each feed, under FEED/file_id=N/",
    )
    source_group.add_argument(
        "--zone",
        help="a folder with files under FEED/batch=B/file_id=N/, where the last load wins",
    )
    source_group.add_argument(
        "--tables",
        help="a folder with the files already split into fields, as FEED.parquet",
    )
    load.add_argument(
        "--feed",
        action="append",
        choices=FEEDS_BY_NAME,
        help="load only this feed; may be repeated",
    )
    load.add_argument(
        "--strictness",
        choices=[level.value for level in Strictness],
        default=defaults.strictness.value,
    )
    load.add_argument(
        "--no-quotes",
        action="store_true",
        help="take double quotes as ordinary characters",
    )
    load.add_argument(
        "--strict-quotes",
        action="store_true",
        help="refuse files with quotes inside unquoted fields",
    )
    load.add_argument(
        "--again",
        action="store_true",
        help="also read the archived files that are audited already",
    )
    load.add_argument(
        "--refuse-ragged",
        action="store_true",
        help="refuse files with short or long records",
    )
    load.add_argument(
        "--record-failures",
        action="store_true",
        help="exit with 0 if files are only refused or missing",
    )
    load.add_argument(
        "--retries",
        type=int,
        default=defaults.retries,
        help="repeats of an attempt that breaks off",
    )
    load.add_argument(
        "--retry-delay",
        type=float,
        default=defaults.retry_delay_seconds,
        help="seconds before one",
    )
    load.add_argument(
        "--preview", action="store_true", help="log the first rows of each feed"
    )
