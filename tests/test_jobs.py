"""Tests for every registered job on realistic, edge-case and empty datasets.

Exact jobs must match their reference SQL. Approximate jobs must be within their error bounds of the exact result.
"""

from __future__ import annotations

import importlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerdock.limits import MAX_BROADCAST_ROWS, MAX_ROWS_PER_KEY
from ledgerdock.plans import (
    file_checks_sql,
    loads_sql,
    merges_sql,
    monitoring_sql,
    screening_sql,
)
from ledgerdock.plans.catalog import JOBS
from tests.support import get_physical_plan, run_duckdb_query, watching_writes

MAX_CONCURRENT_JOBS = 6

# "sample" exercises the small-data paths with whole-stage codegen. "odd" (edge cases) exercises the large-data paths.
CONF_BY_DATASET = {
    "sample": {"spark.sql.codegen.wholeStage": "true"},
    "odd": {
        MAX_BROADCAST_ROWS.name: "0",
        MAX_ROWS_PER_KEY.name: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty": {},
}

pytestmark = pytest.mark.parametrize("tables", CONF_BY_DATASET)


def _get_job_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None
    )


def _parametrize_jobs(*names: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("job", names)


@dataclass(frozen=True)
class JobResult:
    table: pa.Table
    plans: list[str]


@pytest.fixture(scope="module")
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession, table_folders: dict[str, Path]
) -> Iterator[dict[tuple[str, str], Future[JobResult]]]:
    """Run the jobs for the selected tests concurrently, since a single small job underutilizes the machine."""
    plans = defaultdict(list)

    def capture_plan(df: DataFrame) -> None:
        plans[df.sparkSession.conf.get("test.case", None)].append(get_physical_plan(df))

    def run_job(job: str, tables: str) -> JobResult:
        session = spark.newSession()
        for name, value in {
            **CONF_BY_DATASET[tables],
            "test.case": f"{job} {tables}",
        }.items():
            session.conf.set(name, value)
        result_df = JOBS[job](session, str(table_folders[tables]))
        return JobResult(
            result_df.toArrow(),
            [*plans[f"{job} {tables}"], get_physical_plan(result_df)],
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["job"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    with watching_writes(capture_plan):
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(outcomes, job: str, tables: str) -> JobResult:
    return outcomes[job, tables].result()


@pytest.fixture
def rows(outcome: JobResult) -> list[dict]:
    return outcome.table.to_pylist()


@pytest.fixture
def exact(table_folders: dict[str, Path], tables: str) -> Callable[[str], list[dict]]:
    return lambda query: run_duckdb_query(table_folders[tables], query).to_pylist()


def _normalize_rows(rows: list[dict]) -> Counter:
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row.values())
        for row in rows
    )


def _index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@_parametrize_jobs(*(name for name in JOBS if _get_job_sql(name)))
def test_result_matches_reference_sql(outcome, rows, job, tables, table_folders):
    expected = run_duckdb_query(table_folders[tables], _get_job_sql(job))
    assert outcome.table.schema.names == expected.schema.names
    assert outcome.table.schema.types == expected.schema.types
    assert _normalize_rows(rows) == _normalize_rows(expected.to_pylist())


@_parametrize_jobs(*JOBS)
def test_plans_avoid_python_udfs_cartesian_products_and_nested_loop_joins(outcome):
    for operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert not [plan for plan in outcome.plans if operator in plan]


@_parametrize_jobs(
    "balance_change_log",
    "assign_surrogate_ids",
    "report_late_postings",
    "find_double_booked_postings",
)
def test_date_filter_is_pushed_down_to_history_scans(outcome, tables):
    scans = re.findall(
        r"FileScan .*/ds_\w+\.parquet.* PushedFilters: (.*) ReadSchema",
        "\n".join(outcome.plans),
    )
    assert (
        tables == "empty"
        or scans
        and all(re.search(r"In\((oper|on)_date", filters) for filters in scans)
    )


@_parametrize_jobs("append_load_audit")
def test_each_expected_file_is_audited_with_a_new_increasing_id(rows, exact):
    new_ids = [
        row.pop("audit_id") for row in sorted(rows, key=lambda row: row["file_id"])
    ]
    existing_ids = [row["id"] for row in exact(loads_sql.EARLIER_AUDIT_IDS)]
    assert existing_ids + new_ids == sorted(set(existing_ids + new_ids))
    assert _normalize_rows(rows) == _normalize_rows(
        exact(loads_sql.EXPECTED_FILE_OUTCOMES)
    )


@_parametrize_jobs("preflight_balance_uploads")
def test_each_upload_has_a_status_and_each_failure_has_a_reason(rows, exact):
    for row in rows:
        assert (row.pop("reason") is None) == (row["status"] == "loaded")
    assert _normalize_rows(rows) == _normalize_rows(
        exact(file_checks_sql.BALANCE_UPLOAD_STATUSES)
    )


@_parametrize_jobs("compact_posting_table")
def test_compaction_leaves_one_file_per_small_partition_and_preserves_totals(
    rows, exact
):
    for row in rows:
        assert row.pop("files_before") >= row.pop("files_after") == 1
    assert _normalize_rows(rows) == _normalize_rows(
        exact(merges_sql.TOTALS_AFTER_APPENDING)
    )


@_parametrize_jobs("group_audit_errors")
def test_each_failure_is_grouped_under_one_normalized_cause(rows, exact):
    failures = exact(monitoring_sql.FAILED_ATTEMPTS)
    assert sum(row["failures"] for row in rows) == len(failures)
    assert len(_index_by_key(rows, "cause")) <= 15
    assert not any(
        character.isdigit() or character == "/"
        for row in rows
        for character in row["cause"]
    )


@_parametrize_jobs("approx_distinct_accounts")
def test_active_account_estimates_are_within_five_percent(rows, exact):
    actual = _index_by_key(rows, "period_name")
    expected = _index_by_key(
        exact(screening_sql.EXACT_DISTINCT_ACCOUNTS), "period_name"
    )
    assert actual.keys() == expected.keys()
    for period, expected_row in expected.items():
        assert actual[period]["postings"] == expected_row["postings"]
        assert actual[period]["active_accounts"] == pytest.approx(
            expected_row["active_accounts"], rel=0.05, abs=2
        )


@_parametrize_jobs("approx_amount_quantiles")
def test_quantiles_are_observed_amounts_within_rank_tolerance(rows, exact):
    amounts = {
        row["file_id"]: row["amounts"]
        for row in exact(screening_sql.SORTED_AMOUNTS_BY_FILE)
    }
    actual = _index_by_key(rows, "file_id", "percent_point")
    assert actual.keys() == {
        (file_id, percentile)
        for file_id in amounts
        for percentile in (1, 25, 50, 75, 99)
    }
    for (file_id, percentile), row in actual.items():
        sorted_amounts = amounts[file_id]
        value_count = len(amounts[file_id])
        min_rank = bisect_left(sorted_amounts, row["amount"]) + 1
        max_rank = bisect_right(sorted_amounts, row["amount"])
        tolerance = 0.005 * value_count + 1
        assert row["value_count"] == value_count
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= value_count * percentile / 100
            <= max_rank + tolerance
        )
    quantiles = [
        (file_id, actual[file_id, percentile]["amount"])
        for file_id, percentile in sorted(actual)
    ]
    assert quantiles == sorted(quantiles)


@_parametrize_jobs("approx_hot_accounts")
def test_reports_hot_accounts_and_excludes_low_volume_accounts(rows, exact):
    counts = {
        (row["side"], row["account_rk"]): row["row_count"]
        for row in exact(screening_sql.EXACT_ROWS_BY_ACCOUNT)
    }
    total = sum(counts.values()) // 2
    actual = _index_by_key(rows, "side", "account_rk")
    assert {
        account for account, count in counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for account, row in actual.items():
        assert counts[account] >= 0.005 * total
        assert abs(row["estimated_rows"] - counts[account]) <= math.ceil(0.0025 * total)
        assert row["total_rows"] == total


@_parametrize_jobs("approx_file_overlap")
def test_reports_near_duplicate_files_and_excludes_dissimilar_files(rows, exact):
    key_columns = ("earlier_file_id", "later_file_id")
    actual = _index_by_key(rows, *key_columns)
    expected = _index_by_key(exact(screening_sql.EXACT_FILE_OVERLAP), *key_columns)
    assert {
        pair
        for pair, expected_row in expected.items()
        if expected_row["similarity"] >= 0.7
    } <= actual.keys()
    for pair, row in actual.items():
        assert expected[pair]["similarity"] >= 0.4
        assert row["similarity"] == pytest.approx(
            expected[pair]["similarity"], abs=0.15
        )


@_parametrize_jobs("approx_existing_key_screen")
def test_key_screen_has_no_false_negatives_and_few_false_positives(rows, exact):
    key_columns = ("id", "oper_date", "credit_account_rk", "debet_account_rk")
    actual = _index_by_key(rows, *key_columns)
    expected = _index_by_key(exact(screening_sql.EXACT_EXISTING_KEYS), *key_columns)
    assert actual.keys() == expected.keys()
    assert all(
        actual[key]["maybe_stored"] for key, row in expected.items() if row["is_stored"]
    )
    new_key_flags = [
        actual[key]["maybe_stored"]
        for key, row in expected.items()
        if not row["is_stored"]
    ]
    assert sum(new_key_flags) <= 0.02 * len(new_key_flags) + 5


@_parametrize_jobs("sample_postings_for_review")
def test_sample_contains_one_percent_of_rows_per_date(rows, exact):
    postings = exact(screening_sql.POSTINGS_WITH_DATE_ROWS)
    assert _normalize_rows(rows) <= _normalize_rows(postings)
    expected_counts = {
        row["oper_date"]: math.ceil(row["date_rows"] / 100) for row in postings
    }
    assert Counter(row["oper_date"] for row in rows) == expected_counts
