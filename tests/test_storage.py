"""Tests for table storage, locking and scratch space."""

from __future__ import annotations

import os
import threading
import time
from contextlib import ExitStack
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerdock import scratch
from ledgerdock.feeds import BALANCES, CURRENCIES, LINEAGE_COLUMNS
from ledgerdock.limits import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, ROWS_PER_TASK
from ledgerdock.operators import by_date
from ledgerdock.operators.merge import batch_wins
from ledgerdock.session import map_concurrently
from ledgerdock.shared_path import SharedPath
from ledgerdock.storage import locks
from ledgerdock.storage.partitions import SPARE_FOLDER
from ledgerdock.storage.tables import (
    DatePartitionedTable,
    SchemaDriftError,
    SnapshotTable,
)
from ledgerdock.storage.warehouse import DETAIL, MARTS, Warehouse
from tests.balances import read_data_files
from tests.support import to_multiset, get_executed_plan, frame

SCHEMA = {"day": "date", "k": "int", "a": "int", "b": "int"}
KEY_COLUMNS = ["day", "k"]
MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)
FRIDAY = date(2024, 2, 9)
EXISTING_ROWS = [(MONDAY, 1, 0, 0), (TUESDAY, 1, 0, 0), (TUESDAY, 2, 0, 0)]
BATCH_ROWS = [(TUESDAY, 2, 5, None), (FRIDAY, 1, 5, 5)]


def create_populated_table(warehouse, table_class, **options):
    table = warehouse.table(
        table_class, MARTS, "things", SCHEMA, KEY_COLUMNS, **options
    )
    table.append(frame(warehouse.spark, SCHEMA, EXISTING_ROWS))
    return table


@pytest.mark.parametrize(
    "broadcast_limit", ["1000", "0"], ids=["few corrections", "many corrections"]
)
@pytest.mark.parametrize("rows_per_key", [1, None], ids=["unique keys", "any keys"])
def test_merge_rewrites_only_affected_partitions(
    spark, warehouse, settings, broadcast_limit, rows_per_key
):
    settings({MAX_BROADCAST_ROWS.name: broadcast_limit})
    table = create_populated_table(warehouse, DatePartitionedTable)
    files_before = read_data_files(table)
    assert table.merge(frame(spark, SCHEMA, BATCH_ROWS), batch_wins, rows_per_key) == {
        TUESDAY,
        FRIDAY,
    }
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.name).select(*SCHEMA))
        == to_multiset(EXISTING_ROWS[:2] + BATCH_ROWS)
    )
    assert {
        path.parent.name
        for path, _ in files_before.items() & read_data_files(table).items()
    } == {f"day={MONDAY}"}


def test_repartition_splits_skewed_date_and_packs_small_dates_in_one_shuffle(
    spark, settings
):
    settings({ROWS_PER_TASK.name: "500"})
    df = spark.range(20_000).selectExpr(
        f"date_add(DATE '{MONDAY}', int(greatest(id div 100, 149))) AS day", "id"
    )
    repartitioned_df = by_date.repartition_by_date(
        df, "day", ["day", "id"], by_date.count_by_date(df, "day")
    )
    rows_per_file_df = repartitioned_df.groupBy(by_date.TASK_COLUMN, "day").count()
    assert get_executed_plan(rows_per_file_df).count("ShuffleQueryStage") == 1
    task_count, date_count = 41, 51
    assert rows_per_file_df.count() <= task_count + date_count
    task_sizes = [
        size
        for _, size in repartitioned_df.groupBy(by_date.TASK_COLUMN).count().collect()
    ]
    assert task_sizes == pytest.approx([500] * task_count, rel=0.2)


def test_small_partition_is_written_as_single_file(spark, warehouse):
    table = warehouse.table(DatePartitionedTable, MARTS, "things", SCHEMA, KEY_COLUMNS)
    table.append(frame(spark, SCHEMA, [(MONDAY, k, 0, 0) for k in range(500)]))
    assert len(read_data_files(table)) == 1


def test_reads_only_partitions_matching_batch_dates(spark, warehouse):
    existing_df = create_populated_table(warehouse, DatePartitionedTable).read_rivals(
        frame(spark, SCHEMA, BATCH_ROWS)
    )
    assert {path.split("/")[-2] for path in existing_df.inputFiles()} == {
        f"day={TUESDAY}"
    }


@pytest.mark.parametrize("kind", [DatePartitionedTable, SnapshotTable])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, warehouse, kind):
    def failing_strategy(candidates_df, key):
        return batch_wins(candidates_df, key).selectExpr(
            *KEY_COLUMNS, "a", "if(b = 5, raise_error('lost'), b) AS b"
        )

    table = create_populated_table(warehouse, kind)
    batch_df = scratch.materialize(frame(spark, SCHEMA, BATCH_ROWS)).rows
    with pytest.raises(PySparkException, match="lost"):
        table.merge(batch_df, failing_strategy)
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.name).select(*SCHEMA))
        == to_multiset(EXISTING_ROWS)
    )
    table.merge(batch_df, batch_wins)
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS[:2] + BATCH_ROWS)


def test_merge_retry_after_interrupted_commit_preserves_existing_rows(spark, warehouse):
    table = create_populated_table(warehouse, DatePartitionedTable)
    batch_df = frame(spark, SCHEMA, BATCH_ROWS)
    table.merge(batch_df, batch_wins)
    root = SharedPath(spark, table.location)
    staging_dir = root.child(".spark-staging-1")
    staging_dir.make_folder()
    for day in (TUESDAY, FRIDAY):
        root.child(f"day={day}").move_to(staging_dir.child(f"day={day}"))

    table.merge(batch_df, batch_wins)
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS[:2] + BATCH_ROWS)


def test_bulk_merge_into_one_partition_does_not_shuffle_partitions_with_few_updates(
    spark, warehouse, settings
):
    def spy_strategy(candidates_df, key):
        existing_keys_seen.update(
            to_multiset(candidates_df.filter("is_stored").select(*KEY_COLUMNS))
        )
        return batch_wins(candidates_df, key)

    settings({MAX_BROADCAST_ROWS.name: "10"})
    table = create_populated_table(warehouse, DatePartitionedTable)
    existing_keys_seen = set()
    bulk_rows = [(MONDAY, k, 1, 1) for k in range(2, 50)]
    table.merge(frame(spark, SCHEMA, bulk_rows + BATCH_ROWS), spy_strategy)
    assert existing_keys_seen == {(MONDAY, 1), (TUESDAY, 2)}
    assert to_multiset(table.read()) == to_multiset(
        EXISTING_ROWS[:2] + bulk_rows + BATCH_ROWS
    )


def test_replaced_partitions_are_deleted_only_by_run_that_wrote_them(spark, warehouse):
    table = create_populated_table(warehouse, DatePartitionedTable)
    table.merge(frame(spark, SCHEMA, BATCH_ROWS), batch_wins)
    files_before = read_data_files(table)
    assert not [path for path in files_before if SPARE_FOLDER in path.parts]
    next_run_table = Warehouse(spark, warehouse.root, warehouse.prefix).table(
        DatePartitionedTable, MARTS, "things", SCHEMA, KEY_COLUMNS
    )
    next_run_table.merge(frame(spark, SCHEMA, BATCH_ROWS), batch_wins)
    assert {path.name for path in files_before} < {
        path.name for path in read_data_files(table)
    }
    assert (
        to_multiset(table.read())
        == to_multiset(spark.read.parquet(table.location).select(*SCHEMA))
        == to_multiset(EXISTING_ROWS[:2] + BATCH_ROWS)
    )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, warehouse
):
    table = create_populated_table(warehouse, DatePartitionedTable)
    late_rows = [(TUESDAY, 3, 0, 0)]
    table.append(frame(spark, SCHEMA, late_rows))
    files_before = read_data_files(table)
    table.compact(file_bytes=100)
    assert read_data_files(table) == files_before

    table.compact()
    files_after = read_data_files(table)
    table.compact()
    assert read_data_files(table) == files_after
    assert [path.parent.name for path in files_after if path not in files_before] == [
        f"day={TUESDAY}"
    ]
    assert len(files_after) == 2
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS + late_rows)


def test_null_partition_date_raises_descriptive_error(spark, warehouse):
    with pytest.raises(ValueError, match="1 rows for .*things have no day"):
        create_populated_table(warehouse, DatePartitionedTable).append(
            frame(spark, SCHEMA, [*BATCH_ROWS, (None, 1, 1, 1)])
        )


def test_unpartitioned_target_is_reported_as_schema_drift(spark, warehouse):
    df = frame(
        spark,
        {**BALANCES.columns, **LINEAGE_COLUMNS},
        [(FRIDAY, 1, 34, Decimal(5), 1, 1)],
    )
    warehouse.replace(DETAIL, BALANCES.name, df)
    for prefix in (warehouse.prefix, f"other_{warehouse.prefix}"):
        (drift,) = Warehouse(spark, warehouse.root, prefix).create([BALANCES])
        assert "is partitioned by nothing, not by on_date" in str(drift)


def test_reader_keeps_snapshot_when_new_version_is_published(spark, warehouse):
    table = create_populated_table(warehouse, SnapshotTable)
    snapshot_df = table.read()
    assert (
        table.merge(frame(spark, SCHEMA, BATCH_ROWS), batch_wins)
        == table.version()
        == 2
    )
    assert (
        to_multiset(snapshot_df)
        == to_multiset(table.read_version(1))
        == to_multiset(EXISTING_ROWS)
    )
    assert to_multiset(spark.table(table.name)) == to_multiset(
        EXISTING_ROWS[:2] + BATCH_ROWS
    )


def test_writer_expires_only_its_own_old_snapshots(spark, warehouse):
    create_populated_table(warehouse, SnapshotTable)
    next_run_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    table = next_run_warehouse.table(
        SnapshotTable, MARTS, "things", SCHEMA, KEY_COLUMNS, versions_kept=1
    )
    for _ in range(2):
        table.publish(frame(spark, SCHEMA, BATCH_ROWS))
    assert {path.parent.name for path in read_data_files(table)} == {
        "v00000001",
        "v00000003",
    }


def test_new_catalog_registers_existing_tables_from_storage(spark, warehouse):
    row = (FRIDAY, 1, 34, Decimal(5))
    warehouse.target(BALANCES).append(frame(spark, BALANCES.columns, [row]))
    other_warehouse = Warehouse(spark, warehouse.root, f"other_{warehouse.prefix}")
    assert other_warehouse.create() == []
    assert to_multiset(
        spark.table(other_warehouse.target(BALANCES).name).select(*BALANCES.columns)
    ) == to_multiset([row])


def test_two_warehouses_cannot_share_a_catalog_name(spark, warehouse, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / name), warehouse.prefix)
        for name in ("main site", "main site 2")
    )
    first.target(CURRENCIES)
    Warehouse(spark, first.root, first.prefix).target(CURRENCIES)
    with pytest.raises(SchemaDriftError, match="choose another prefix"):
        second.target(CURRENCIES)


def test_table_with_schema_drift_is_reported_and_left_unchanged(spark, warehouse):
    table_name = f"{warehouse.namespace(DETAIL)}.{CURRENCIES.name}"
    spark.sql(f"CREATE TABLE {table_name} USING parquet AS SELECT 36 AS currency_code")
    (drift,) = warehouse.create()
    assert "currency_code string" in str(drift)
    assert "has (currency_code int) instead" in str(drift)
    assert to_multiset(spark.table(table_name)) == to_multiset([(36,)])
    with pytest.raises(SchemaDriftError):
        warehouse.target(CURRENCIES)


def test_locks_enforce_mutual_exclusion(spark, tmp_path):
    thread_locks = {"a": threading.Lock(), "b": threading.Lock()}

    def hold_lock(_):
        with locks.hold_any(spark, str(tmp_path), list(thread_locks)) as lock_name:
            assert thread_locks[lock_name].acquire(blocking=False)
            time.sleep(0.05)
            thread_locks[lock_name].release()

    map_concurrently(spark, hold_lock, range(8))
    assert not list(tmp_path.rglob("ticket-*"))


def test_stale_lock_file_is_skipped_but_not_deleted(spark, tmp_path):
    lock_file = tmp_path / "a" / "ticket-0"
    lock_file.parent.mkdir()
    lock_file.touch()
    stale_time = time.time() - locks.STALE_AFTER_SECONDS - 1
    os.utime(lock_file, (stale_time, stale_time))
    with locks.hold_any(spark, str(tmp_path), ["a"]):
        assert (tmp_path / "a" / "ticket-1").exists()
    assert list(tmp_path.rglob("ticket-*")) == [lock_file]


def test_late_release_by_stale_holder_does_not_free_current_lock(spark, tmp_path):
    with ExitStack() as stale_holder:
        stale_holder.enter_context(locks.hold_any(spark, str(tmp_path), ["a"]))
        os.utime(tmp_path / "a" / "ticket-0", (0, 0))
        with locks.hold_any(spark, str(tmp_path), ["a"]):
            stale_holder.close()
            with locks.hold_any(spark, str(tmp_path), ["a", "b"]) as lock_name:
                assert lock_name == "b"


@pytest.mark.parametrize("kind", [DatePartitionedTable, SnapshotTable])
def test_commit_fails_after_lock_is_lost(spark, warehouse, tmp_path, kind):
    table = create_populated_table(warehouse, kind)
    with table.locked(), pytest.raises(locks.LockLostError):
        os.utime(next(tmp_path.rglob("ticket-0")), (0, 0))
        with locks.hold_any(spark, table.lock.folder, [table.lock.name]):
            pass
        table.merge(frame(spark, SCHEMA, BATCH_ROWS), batch_wins)
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_materialize_writes_to_checkpoint_dir(spark):
    result = scratch.materialize(spark.range(10), highest="max(id)")
    assert (result.row_count, result.measures) == (10, {"highest": 9})
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in result.rows.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = scratch.materialize(spark.range(3)).rows
    with scratch.scratch_scope():
        (temp_warehouse,) = map_concurrently(spark, Warehouse.temporary, [spark])
        table = temp_warehouse.target(BALANCES)
        assert spark.catalog.tableExists(table.name)
    assert not spark.catalog.databaseExists(f"{temp_warehouse.prefix}{DETAIL}")
    assert not SharedPath(spark, temp_warehouse.root).exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "limit", [None, MAX_BROADCAST_ROWS.name, MAX_BROADCAST_BYTES.name]
)
def test_result_is_broadcast_only_within_row_and_byte_limits(spark, settings, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if limit:
        settings({limit: "9"})
    joined_df = spark.range(100).join(
        scratch.materialize(spark.range(10)).join_side, "id"
    )
    assert ("Broadcast" in get_executed_plan(joined_df)) == (limit is None)
