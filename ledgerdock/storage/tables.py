"""Parquet table types, with write operations that rewrite as little data as possible.

The table folder is the source of truth: every read lists it again, so runs in different applications see each
other's writes even without a shared metastore. The catalog entry is kept in sync for SQL users.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.sql import (
    Columns,
    date_in_predicate,
    empty_dataframe,
    row_hash,
    schema_ddl,
    string_literal,
)
from ledgerdock.limits import MAX_BROADCAST_ROWS, MAX_ROWS_PER_KEY
from ledgerdock.operators import by_date
from ledgerdock.operators.dedupe import dedupe_by_key
from ledgerdock.operators.merge import (
    MergeRule,
    merge_rows,
    union_stored_and_batch,
    filter_new_keys,
)
from ledgerdock.shared_path import SharedPath
from ledgerdock.storage.locks import Lock, Lease
from ledgerdock.storage.partitions import PartitionFolders, SimulatedCrash, CommitPhase


class SchemaDriftError(RuntimeError):
    """A table's schema, partitioning or location differs from its declaration. It is never migrated automatically."""


@dataclass
class Table:
    """An append-only Parquet table. Subclasses may also support updates.

    Attributes:
        name: Table name in the catalog, including the namespace.
        location: Path of the table folder.
        lock: Lock that serializes writers.
        columns: The declared columns.
        key: The columns that identify a row.
        bookkeeping: Additional metadata columns used by the loads; null if the writer does not supply them.
    """

    spark: SparkSession
    name: str
    location: str
    lock: Lock
    columns: Columns
    key: Sequence[str] = ()
    bookkeeping: Columns = field(default_factory=dict)

    @property
    def stored_columns(self) -> Columns:
        """The declared columns followed by the metadata columns."""
        return {**self.columns, **self.bookkeeping}

    @property
    def partition_column(self) -> str | None:
        """The partition column, or None if the table is unpartitioned."""
        return None

    def locked(self) -> AbstractContextManager[Lease]:
        """Block until the exclusive write lock is acquired. Methods that need the lock acquire it themselves."""
        return self.lock.held(self.spark)

    def create(self) -> None:
        """Create the table if it does not exist, including any files already at its location."""
        self._check_partitions(
            {name.rpartition("=")[0] or None for name in self._stored_names()}
        )
        if self.spark.catalog.tableExists(self.name):
            self._check_columns(self.spark.table(self.name))
            self._check_catalog_entry()
            return
        if self._stored_names():
            self._check_columns(self._some_files())
        self._register()

    def has_files(self) -> bool:
        """Return whether any write has been committed, ignoring files left by interrupted writes."""
        return bool(self._stored_names())

    def read(self) -> DataFrame:
        """Read the current rows. Call again after every write to the table."""
        return self._reader().parquet(self._data_folder())

    def read_rivals(self, batch_df: DataFrame) -> DataFrame:
        """Read all rows that may share a key with ``batch_df``, pruning others where the layout allows."""
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""
        self._conform(df).write.mode("append").parquet(self.location)
        self.spark.catalog.refreshTable(self.name)

    def append_new(self, batch_df: DataFrame, order_by: str | None = None) -> None:
        """Insert one row per new key, keeping the first by the SQL sort expression ``order_by``, if given."""
        with self.locked():
            self.append(self._new_rows(self.read(), batch_df, order_by))

    def _new_rows(
        self, stored_df: DataFrame, df: DataFrame, order_by: str | None
    ) -> DataFrame:
        deduped_df = (
            dedupe_by_key(df, self.key, order_by)
            if order_by
            else df.dropDuplicates(list(self.key))
        )
        return filter_new_keys(stored_df, deduped_df, self.key)

    def _data_folder(self) -> str:
        return self.location

    def _stored_names(self) -> list[str]:
        names = SharedPath(self.spark, self._data_folder()).child_names()
        return [name for name in names if not name.startswith(("_", "."))]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(schema_ddl(self.stored_columns))

    def _conform(self, df: DataFrame) -> DataFrame:
        missing_columns = self.bookkeeping.keys() - set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_columns else name} AS {sql_type}) AS {name}"
                for name, sql_type in self.stored_columns.items()
            )
        )

    def _some_files(self) -> DataFrame:
        """Read stored data using the schema inferred from its files rather than the declared one."""
        return self.spark.read.parquet(self._data_folder())

    def _check_columns(self, stored_df: DataFrame) -> None:
        actual = set(stored_df.dtypes)
        expected = set(self.stored_columns.items())
        if actual != expected:
            missing = dict(sorted(expected - actual))
            unexpected = dict(sorted(actual - expected))
            raise SchemaDriftError(
                f"{self.name} lacks ({schema_ddl(missing)}) and has ({schema_ddl(unexpected)}) instead"
            )

    def _check_partitions(self, actual_columns: set[str | None]) -> None:
        for column in actual_columns - {self.partition_column}:
            raise SchemaDriftError(
                f"{self.name} is partitioned by {column or 'nothing'}, not by {self.partition_column or 'nothing'}"
            )

    def _check_catalog_entry(self) -> None:
        names, values, _ = zip(
            *self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        )
        self._check_partitions(
            {names[names.index("# col_name") + 1] if "# col_name" in names else None}
        )
        actual_path = SharedPath(
            self.spark, unquote(values[names.index("Location")])
        ).absolute()
        if not f"{actual_path}/".startswith(f"{self.location}/"):
            raise SchemaDriftError(
                f"{self.name} lies in {actual_path}, not in {self.location}; choose another prefix"
            )

    def _register(self) -> None:
        folder = self._data_folder()
        SharedPath(self.spark, folder).make_folder()
        partition_clause = (
            f"PARTITIONED BY ({self.partition_column})" if self.partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl(self.stored_columns)}) "
            f"USING parquet {partition_clause} LOCATION {string_literal(folder)}"
        )
        if self.partition_column:
            self._register_partitions(self._stored_names())

    def _register_partitions(
        self, added: Iterable[str], dropped: Iterable[str] = ()
    ) -> None:
        """Add and drop catalog partitions, given their folder names."""
        for action, separator, names in (
            ("ADD IF NOT EXISTS", " ", added),
            ("DROP IF EXISTS", ", ", dropped),
        ):
            if partition_specs := separator.join(
                "PARTITION ({} = '{}')".format(*name.split("=")) for name in names
            ):
                self.spark.sql(f"ALTER TABLE {self.name} {action} {partition_specs}")
        self.spark.catalog.refreshTable(self.name)


class RunLog(Table):
    """An append-only table partitioned by run, with an increasing ``id``.

    Neither appending nor reading a single run scans older files. Requires the ``bookkeeping`` columns ``run_id``
    and ``run_key``.
    """

    partition_column = "run_key"

    def last_id(self) -> int:
        """Return the highest id, or 0. Each append caches it; the table is scanned only after an interrupted append."""
        cached_id = self._note().read_text()
        if cached_id.endswith("\n"):
            return int(cached_id)
        return (
            self.read().selectExpr("nvl(max(id), 0)").first()[0]
            if self.has_files()
            else 0
        )

    def read_run(self, run_id: str) -> DataFrame:
        """Read the rows of a single run."""
        folder = f"{self.location}/{self._folder_name(run_id)}"
        if not SharedPath(self.spark, folder).exists():
            return empty_dataframe(self.spark, self.stored_columns)
        return self._reader().option("basePath", self.location).parquet(folder)

    def append(self, df: DataFrame, run_id: str | None = None) -> None:
        """Append the rows of a run, or imported rows if ``run_id`` is None."""
        folder = self._folder_name(run_id)
        observation = Observation()
        run_cols = {"run_key": F.lit(folder.partition("=")[2])} | (
            {} if run_id is None else {"run_id": F.lit(run_id)}
        )
        writer = (
            self._conform(df.withColumns(run_cols))
            .observe(observation, F.max("id").alias("id"))
            .write
        )
        with self.locked() as lease:
            last_id = self.last_id()
            lease.confirm()
            self._note().write_text("")
            writer.mode("append").partitionBy("run_key").parquet(self.location)
            max_written_id = observation.get["id"]
            self._note().write_text(f"{max(last_id, max_written_id or 0)}\n")
        if max_written_id is not None:
            self._register_partitions([folder])

    def _folder_name(self, run_id: str | None) -> str:
        return f"run_key={'none' if run_id is None else 'r' + hashlib.sha256(run_id.encode()).hexdigest()[:32]}"

    def _note(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/_last_id")


class DatePartitionedTable(Table):
    """A table partitioned by the date column in its key, so that writes touch only the affected partitions.

    Writes are atomic across partitions; see `storage.partitions`. Input rows are counted by date before they are
    written, so they are evaluated more than once. Stage expensive inputs first.
    """

    @property
    def partition_column(self) -> str:
        return next(name for name in self.key if self.columns[name] == "date")

    def dates(self) -> set[date]:
        """Return the partition dates, waiting for any in-progress commit and recovering any interrupted one."""
        while (names := self._folders.listed()) is None:
            with self.locked():
                self._folders.finish_pending()
                self._register_partitions(self._stored_names())
        return {date.fromisoformat(name.partition("=")[2]) for name in names}

    def create(self) -> None:
        super().create()
        self.dates()

    def has_files(self) -> bool:
        return bool(self.dates())

    def read(self) -> DataFrame:
        return self.read_dates(None)

    def read_dates(self, dates: Iterable[date] | None) -> DataFrame:
        """Read the given dates (all if None), listing only their folders and retrying after a concurrent commit."""
        root = self._folders.root
        requested_dates = None if dates is None else set(dates)
        while True:
            initial_mtime = root.modified_at()
            try:
                df = self._read_folders(
                    self.dates()
                    if requested_dates is None
                    else self.dates() & requested_dates
                )
                if root.modified_at() == initial_mtime:
                    return df
            except AnalysisException:
                if root.modified_at() == initial_mtime:
                    raise

    def read_rivals(self, batch_df: DataFrame) -> DataFrame:
        return self.read_dates(self._count(batch_df))

    def append(self, df: DataFrame) -> None:
        if counts := self._count(df):
            self._commit(self._spread(df, counts))

    def append_new(self, batch_df: DataFrame, order_by: str | None = None) -> None:
        if counts := self._count(batch_df):
            with self.locked():
                self._commit(
                    self._spread(
                        self._new_rows(self.read_dates(counts), batch_df, order_by),
                        counts,
                    )
                )

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``, which is evaluated just once."""
        self._commit(df.hint("rebalance", self.partition_column), replaced=())

    def merge(
        self, batch_df: DataFrame, rule: MergeRule, rows_per_key: int | None = None
    ) -> set[date]:
        """Merge a batch into the affected partitions and return their dates. Partitions left empty are dropped.

        A typical batch has one or two large dates and a few corrections to others. Keys for the dates with the
        fewest corrections are broadcast, up to the broadcast limit, so the unaffected rows of those dates are
        copied without a shuffle.

        Args:
            rows_per_key: Upper bound on the batch's rows per key, if known. If it rules out key skew, a
                single shuffle handles both the merge and the output file layout. Otherwise the rule
                runs in a separate shuffle, with map-side partial aggregation per key.
        """
        counts = self._count(batch_df)
        if not counts:
            return set()
        with self.locked():
            overlapping_dates = sorted(self.dates() & counts.keys(), key=counts.get)
            running_totals = accumulate(map(counts.get, overlapping_dates))
            limit = MAX_BROADCAST_ROWS.of(self.spark)
            small_dates = {
                day
                for day, total in zip(overlapping_dates, running_totals)
                if total <= limit
            }
            keys_df = F.broadcast(
                batch_df.filter(
                    date_in_predicate(self.partition_column, small_dates)
                ).select(*self.key)
            )
            stored_df = self._read_folders(small_dates)
            stored_df, unmatched_df = (
                stored_df.join(keys_df, list(self.key), how)
                for how in ("left_semi", "left_anti")
            )
            if large_dates := set(overlapping_dates) - small_dates:
                stored_df = stored_df.unionByName(
                    full_partitions_df := self._read_folders(large_dates)
                )
                counts += self._count(full_partitions_df)

            combined_df = union_stored_and_batch(stored_df, batch_df)
            # Each task has few distinct dates, so sorting is faster with the other key columns first.
            merge_key = sorted(self.key, key=lambda name: name == self.partition_column)
            if rows_per_key is not None and rows_per_key <= MAX_ROWS_PER_KEY.of(
                self.spark
            ):
                merged_df = rule(
                    self._spread(combined_df, counts), [*merge_key, by_date.TASK_COLUMN]
                )
            else:
                merged_df = self._spread(rule(combined_df, merge_key), counts)
            self._commit(
                self._conform(merged_df).unionByName(unmatched_df),
                replaced=overlapping_dates,
            )
        return set(counts)

    def file_counts(self) -> dict[date, int]:
        """Return the number of data files in each date partition."""
        names_by_date = {day: self._folder(day).child_names() for day in self.dates()}
        return {
            day: sum(not name.startswith(("_", ".")) for name in names)
            for day, names in names_by_date.items()
        }

    def compact(self, file_bytes: int = 128 * 2**20) -> None:
        """Compact only the partitions whose data would fit into fewer files of size ``file_bytes``.

        Compacted files can be smaller than their combined inputs, so this repeats until the file counts converge.
        """
        with self.locked():
            while True:
                counts = self.file_counts()
                needed = {
                    day: -(-self._folder(day).size_in_bytes() // file_bytes)
                    for day in counts
                    if counts[day] > 1
                }
                if not (
                    targets := {
                        day: num_files
                        for day, num_files in needed.items()
                        if num_files < counts[day]
                    }
                ):
                    return
                *starts, num_tasks = accumulate(targets.values(), initial=0)
                ranges = ", ".join(
                    f"DATE '{day}', array({start}, {targets[day]})"
                    for day, start in zip(targets, starts)
                )
                task_range = f"map({ranges})[{self.partition_column}]"
                task_id = F.expr(
                    f"int({task_range}[0] + pmod({row_hash(self.key)}, {task_range}[1]))"
                )
                self._commit(
                    self._read_folders(set(targets)).repartitionById(
                        num_tasks, task_id
                    ),
                    replaced=targets,
                )
                if self.file_counts() == counts:
                    return

    @contextmanager
    def crashing_after(self, phase: CommitPhase) -> Iterator[None]:
        """Simulate a crash to test recovery: exit the block after ``phase`` of its first write, without cleanup."""
        self._folders.crash_after = phase
        try:
            with suppress(SimulatedCrash):
                yield
        finally:
            self._folders.crash_after = None

    @cached_property
    def _folders(self) -> PartitionFolders:
        return PartitionFolders(
            SharedPath(self.spark, self.location), self.partition_column
        )

    def _folder_name(self, day: date) -> str:
        return f"{self.partition_column}={day}"

    def _folder(self, day: date) -> SharedPath:
        return self._folders.root.child(self._folder_name(day))

    def _read_folders(self, dates: set[date]) -> DataFrame:
        if not dates:
            return empty_dataframe(self.spark, self.stored_columns)
        folders = [f"{self.location}/{self._folder_name(day)}" for day in sorted(dates)]
        return (
            self._reader()
            .option("basePath", self.location)
            .parquet(*folders)
            .select(*self.stored_columns)
        )

    def _some_files(self) -> DataFrame:
        return self.spark.read.option("basePath", self.location).parquet(
            f"{self.location}/{max(self._stored_names())}"
        )

    def _count(self, df: DataFrame) -> Counter[date]:
        counts = Counter(by_date.count_by_date(df, self.partition_column))
        if None in counts:
            raise ValueError(
                f"{counts[None]} rows for {self.name} have no {self.partition_column} in their key"
            )
        return counts

    def _spread(self, df: DataFrame, counts: Mapping[date, int]) -> DataFrame:
        return by_date.repartition_by_date(df, self.partition_column, self.key, counts)

    def _commit(self, df: DataFrame, replaced: Iterable[date] | None = None) -> None:
        """Append ``df`` or, if ``replaced`` is given, overwrite both those dates and the dates present in ``df``."""
        writer = self._conform(df).write.partitionBy(self.partition_column)
        replaced_partitions = (
            None if replaced is None else set(map(self._folder_name, replaced))
        )
        with self.locked() as lease:
            self.dates()
            written_partitions = self._folders.commit(
                writer.parquet, lease, replaced_partitions
            )
            self._register_partitions(
                written_partitions,
                dropped=(replaced_partitions or set()) - written_partitions,
            )


@dataclass
class SnapshotTable(Table):
    """A table published as full snapshots. Each version has its own folder, and readers see a single version.

    Attributes:
        versions_kept: How many of the versions published by this instance to retain. Intended for
            frequent writers such as streams. By default all versions are retained.
    """

    versions_kept: int | None = None
    _own_folders: list[str] = field(default_factory=list, init=False, repr=False)

    def version(self) -> int:
        """Return the latest published version number; 0 denotes the initial empty table."""
        versions_desc = sorted(self._started_versions(), reverse=True)
        return next(
            (version for version in versions_desc if self._marker(version).exists()), 0
        )

    def read_version(self, version: int) -> DataFrame:
        """Read a specific version, current or historical."""
        return self._reader().parquet(self._version_folder(version))

    def publish(self, df: DataFrame) -> int:
        """Write a new version, switch readers to it once it is complete, and return its number."""
        with self.locked() as lease:
            version = max(self._started_versions(), default=0) + 1
            folder = self._version_folder(version)
            self._conform(df).write.parquet(folder)
            lease.confirm()
            self._marker(version).create_if_absent()
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {string_literal(folder)}"
            )
        self._own_folders.append(folder)
        if self.versions_kept and len(self._own_folders) > self.versions_kept:
            SharedPath(self.spark, self._own_folders.pop(0)).delete()
        return version

    def append(self, df: DataFrame) -> None:
        with self.locked():
            self.publish(self.read().unionByName(self._conform(df)))

    def merge(
        self, batch_df: DataFrame, rule: MergeRule, rows_per_key: int | None = None
    ) -> int:
        """Merge a batch with the current version, publish the result, and return the new version number.

        Uses one shuffle regardless of ``rows_per_key``; see `DatePartitionedTable.merge`.
        """
        with self.locked():
            return self.publish(merge_rows(self.read(), batch_df, self.key, rule))

    def _data_folder(self) -> str:
        return self._version_folder(self.version())

    def _version_folder(self, version: int) -> str:
        return f"{self.location}/v{version:08d}"

    def _marker(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self._version_folder(version)}/_PUBLISHED")

    def _started_versions(self) -> list[int]:
        names = SharedPath(self.spark, self.location).child_names()
        return [
            int(name[1:])
            for name in names
            if name.startswith("v") and name[1:].isdigit()
        ]
