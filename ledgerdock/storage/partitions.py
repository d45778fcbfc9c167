"""Atomic, crash-safe commits across multiple partition folders of a table.

New partitions are written to a staging folder. A single rename marks them as pending and is the commit point: before
it the table is unchanged, and after it any holder of the table lock can move the remaining partitions into place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Literal

from ledgerdock.shared_path import SharedPath
from ledgerdock.storage.locks import Lease

SPARE_FOLDER = "_spare"
"""Table subfolder for uncommitted writes and replaced partitions. Its data is never read."""

_PENDING_PREFIX = "_pending-"
_PENDING_REPLACE_PREFIX = f"{_PENDING_PREFIX}replace-"
_TOMBSTONE_PREFIX = "_emptied."

# Staging folder prefix of Spark's native overwrite, and the subfolder that exists until that write completes.
_SPARK_STAGING = ".spark-staging-"
_SPARK_UNFINISHED = "_temporary"


CommitPhase = Literal["written", "committed"]


class SimulatedCrash(BaseException):
    """Aborts a write and bypasses ``except Exception`` handlers to simulate a process crash."""


class PartitionFolders:
    """Manages the ``column=value`` folders under a table's ``root``. Only `listed` is safe without the table lock."""

    def __init__(self, root: SharedPath, partition_column: str) -> None:
        self.root = root
        self._prefix = f"{partition_column}="
        self.crash_after: CommitPhase | None = None
        self._own_files: set[str] = set()

    def listed(self) -> set[str] | None:
        """Return the partition folder names, or None if a pending commit must be completed first."""
        names = self.root.child_names()
        return (
            None
            if any(name.startswith((_PENDING_PREFIX, _SPARK_STAGING)) for name in names)
            else self._among(names)
        )

    def commit(
        self,
        write_fn: Callable[[str], None],
        lease: Lease,
        replaced: Iterable[str] | None = None,
    ) -> set[str]:
        """Write partitions to a staging folder with ``write_fn``, commit them to the table, and return their names.

        Replaced files are deleted only if this instance wrote all of them. Files from earlier runs are retained in
        `SPARE_FOLDER`.

        Args:
            replaced: If given, new partitions overwrite existing ones, and the partitions named here are removed
                even if they receive no new data. If None, the new files are appended.
        """
        commit_name = f"{_PENDING_PREFIX if replaced is None else _PENDING_REPLACE_PREFIX}{uuid.uuid4().hex}"
        staging_path = self.root.child(f"{SPARE_FOLDER}/draft{commit_name}")
        try:
            write_fn(staging_path.absolute())
            written_partitions = self._among(staging_path.child_names())
            for partition in set(replaced or ()) - written_partitions:
                staging_path.child(_TOMBSTONE_PREFIX + partition).create_if_absent()
            lease.confirm()
        except Exception:
            staging_path.delete()
            raise
        self._own_files.update(staging_path.grandchild_names())
        self._reached("written")
        staging_path.move_to(self.root.child(commit_name))
        self._reached("committed")
        self._finish(commit_name)
        archive_path = self.root.child(f"{SPARE_FOLDER}/{commit_name}")
        if self._own_files.issuperset(archive_path.grandchild_names()):
            archive_path.delete()
        return written_partitions

    def finish_pending(self) -> None:
        """Complete any commits left pending by crashed writers."""
        for name in self.root.child_names():
            if name.startswith(_PENDING_PREFIX):
                self._finish(name)
            elif name.startswith(_SPARK_STAGING):
                self._restore_missing(name)

    def _reached(self, phase: CommitPhase) -> None:
        if phase == self.crash_after:
            raise SimulatedCrash

    def _finish(self, commit_name: str) -> None:
        """Move a commit's partitions into place. Each step is a single rename, so this is safe to retry."""
        pending_path = self.root.child(commit_name)
        existing_partitions = self._among(self.root.child_names())
        for entry in pending_path.child_names():
            if not (partition := entry.removeprefix(_TOMBSTONE_PREFIX)).startswith(
                self._prefix
            ):
                continue
            target_path = self.root.child(partition)
            source_path = pending_path.child(entry)
            if partition in existing_partitions and commit_name.startswith(
                _PENDING_REPLACE_PREFIX
            ):
                target_path.move_to(pending_path.child(f"replaced.{partition}"))
                existing_partitions.remove(partition)
            if partition in existing_partitions:
                for file_name in source_path.child_names():
                    source_path.child(file_name).move_to(target_path.child(file_name))
            elif entry == partition:
                source_path.move_to(target_path)
        self._set_aside(commit_name)

    def _restore_missing(self, staging_name: str) -> None:
        """Restore missing partitions from a leftover Spark staging folder.

        Spark's native overwrite deletes each old partition first, so the staging folder may hold the only copy.
        """
        entries = self.root.child(staging_name).child_names()
        if _SPARK_UNFINISHED not in entries:
            for partition in self._among(entries) - self._among(
                self.root.child_names()
            ):
                self.root.child(f"{staging_name}/{partition}").move_to(
                    self.root.child(partition)
                )
        self._set_aside(staging_name)

    def _set_aside(self, name: str) -> None:
        self.root.child(SPARE_FOLDER).make_folder()
        self.root.child(name).move_to(self.root.child(f"{SPARE_FOLDER}/{name}"))

    def _among(self, names: Iterable[str]) -> set[str]:
        return {name for name in names if name.startswith(self._prefix)}
