"""Test that streaming results are unaffected by arrival order and micro-batch replay."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerdock.feeds import BALANCES, POSTINGS
from ledgerdock.plans import streams_sql
from ledgerdock.plans.catalog import JOBS
from ledgerdock.session import map_concurrently
from ledgerdock.streaming import landing, loads
from ledgerdock.streaming.landing import StreamRunner, read_landing_stream
from ledgerdock.streaming.postings import PendingPostingStream
from tests.balances import (
    amounts,
    collect_audit_rows,
    make_balance_record,
    read_data_files,
    make_raw_rows,
)
from tests.support import to_arrow_table, to_multiset, frame, run_duckdb_query


def arrow_to_multiset(table):
    return to_multiset(row.values() for row in table.to_pylist())


def write_balances_atomically(landing_dir: Path, file_name: str, files: dict) -> None:
    """Stage a file of synthetic balances, then move it into place so a running stream never reads a partial file."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(BALANCES.raw_columns, make_raw_rows(files)),
        landing_dir.parent / file_name,
    )
    shutil.move(landing_dir.parent / file_name, landing_dir / file_name)


def test_out_of_order_and_replayed_batches_give_same_results(
    spark, table_folders, monkeypatch
):
    original_for_each_batch = StreamRunner.for_each_batch

    def for_each_batch_with_replay(runner, name, stream_df, process_batch):
        def process_twice(batch_df, batch_id):
            batch_df = batch_df.checkpoint()
            process_batch(batch_df, batch_id)
            process_batch(batch_df, batch_id)

        return original_for_each_batch(runner, name, stream_df, process_twice)

    monkeypatch.setattr(StreamRunner, "for_each_batch", for_each_batch_with_replay)
    monkeypatch.setattr(
        landing,
        "share_number",
        lambda _df, _order, num_batches: f"pmod(hash(*), {num_batches})",
    )
    job_names = [name for name in JOBS if name.startswith("stream_")]
    input_dir = table_folders["odd"]
    results = map_concurrently(
        spark, lambda name: JOBS[name](spark, str(input_dir)).toArrow(), job_names
    )
    for name, result in zip(job_names, results):
        assert arrow_to_multiset(result) == arrow_to_multiset(
            run_duckdb_query(input_dir, getattr(streams_sql, name.upper()))
        ), name


def test_stream_recovers_from_mid_batch_failure_without_data_loss(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        raw_df = read_landing_stream(spark, str(tmp_path / "in"), BALANCES.raw_columns)
        (query,) = loads.UpsertStream(StreamRunner(warehouse), BALANCES).start(raw_df)
        query.awaitTermination()

    def simulate_crash(*_):
        raise InterruptedError

    write_balances_atomically(
        tmp_path / "in",
        "a.parquet",
        {1: [make_balance_record(1, 1), make_balance_record(2, "x")]},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loads, "append_audit", simulate_crash)
        run_stream()
    run_stream()
    assert amounts(warehouse) == [(1, "1.00")]
    assert collect_audit_rows(warehouse, "batch_id", "rows_read", "rows_written") == [
        (0, 2, 1)
    ]


def test_pending_posting_stream_rewrites_only_affected_partitions(spark, warehouse):
    job = PendingPostingStream(StreamRunner(warehouse))
    days = [date(2024, 2, day) for day in (1, 2, 3)]
    columns = {
        name: POSTINGS.columns.get(name, "bigint")
        for name in (*POSTINGS.key, "first_file_id", "account_rk")
    }

    def apply_and_get_unchanged_partitions(postings, accounts):
        files_before = read_data_files(job.pending)
        rows = [(1, day, credit, debit, 1, None) for day, credit, debit in postings]
        job.apply(
            frame(
                spark, columns, rows + [(*[None] * 5, account) for account in accounts]
            ),
            batch_id=0,
        )
        return {
            path.parent.name
            for path, _ in files_before.items() & read_data_files(job.pending).items()
        }

    apply_and_get_unchanged_partitions([(days[0], 1, 2), (days[1], 3, 4)], accounts=[1])
    assert apply_and_get_unchanged_partitions([(days[2], 5, 1)], accounts=[1]) == {
        f"oper_date={day}" for day in days[:2]
    }
    assert apply_and_get_unchanged_partitions([], accounts=[2, 3]) == {
        f"oper_date={days[2]}"
    }
    assert to_multiset(
        job.pending.read().select("oper_date", "unknown_side")
    ) == to_multiset([(days[1], "debet"), (days[2], "credit")])


def test_late_arriving_older_file_does_not_overwrite_correction(
    spark, warehouse, tmp_path
):
    write_balances_atomically(
        tmp_path / "in", "new.parquet", {2: [make_balance_record(1, 2)]}
    )
    raw_df = read_landing_stream(
        spark, str(tmp_path / "in"), BALANCES.raw_columns, max_files=1
    )
    (query,) = loads.UpsertStream(
        StreamRunner(warehouse, interval="100 milliseconds"), BALANCES
    ).start(raw_df)
    try:
        query.processAllAvailable()
        write_balances_atomically(
            tmp_path / "in",
            "old.parquet",
            {1: [make_balance_record(1, 1), make_balance_record(2, 1)]},
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert amounts(warehouse) == [(1, "2.00"), (2, "1.00")]
    assert collect_audit_rows(warehouse, "batch_id") == [(0,), (1,)]
