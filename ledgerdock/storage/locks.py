"""File-based locks that coordinate load runs across threads or separate applications.

Parquet tables have no transactions, so writes must be serialized. A lock is a folder, acquired by creating
its current lease file. The holder renews the lease with a heartbeat and deletes the file on release. A stale
lease is permanently revoked, and the next lease number becomes current. This lets a stalled run always
detect that it has lost the lock, and ensures that no run deletes another run's lease file.
"""

from __future__ import annotations

import itertools
import logging
import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ledgerdock.shared_path import SharedPath

logger = logging.getLogger(__name__)

STALE_AFTER_SECONDS = 600
_REFRESH_SECONDS = 30
_INITIAL_BACKOFF_SECONDS = 0.02
_MAX_BACKOFF_SECONDS = 5.0


class LockLostError(RuntimeError):
    """Raised when another run has taken over a stalled run's lock. Data read in the meantime may be stale."""


class Lease:
    """A numbered lease on the lock ``name``."""

    def __init__(self, folder: SharedPath, name: str, generation: int) -> None:
        self.name = name
        self.file = folder.child(f"{name}/ticket-{generation}")
        self.revocation = folder.child(f"{name}/revoked-{generation}")

    def confirm(self) -> None:
        """Renew the lease and verify that it has not been revoked. Call immediately before a commit."""
        self.file.touch()
        if self.revocation.exists():
            raise LockLostError(f"another run has taken over the lock {self.name}")


_held_locks: ContextVar[tuple[tuple[Lock, Lease], ...]] = ContextVar(
    "held_locks", default=()
)


@dataclass(frozen=True)
class Lock:
    """A reentrant lock identified by its folder and name."""

    folder: str
    name: str

    @contextmanager
    def held(self, spark: SparkSession) -> Iterator[Lease]:
        """Block until the lock is acquired and yield its lease, reusing the lease if the caller already holds it."""
        if lease := dict(_held_locks.get()).get(self):
            yield lease
            return
        with _hold_lease(spark, self.folder, [self.name]) as lease:
            token = _held_locks.set((*_held_locks.get(), (self, lease)))
            try:
                yield lease
            finally:
                _held_locks.reset(token)


@contextmanager
def hold_any(spark: SparkSession, folder: str, names: Sequence[str]) -> Iterator[str]:
    """Block until one of the named locks in ``folder`` is available, acquire it, and yield its name."""
    with _hold_lease(spark, folder, names) as lease:
        yield lease.name


@contextmanager
def _hold_lease(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Iterator[Lease]:
    lease = _wait_for_lease(SharedPath(spark, folder), names)
    released = threading.Event()

    def run_heartbeat() -> None:
        while not released.wait(_REFRESH_SECONDS):
            try:
                lease.file.touch()
            except Py4JJavaError:
                logger.warning(
                    "could not refresh the lock %s; trying again",
                    lease.name,
                    exc_info=True,
                )

    heartbeat_thread = threading.Thread(
        target=run_heartbeat, name=f"lock-{lease.name}", daemon=True
    )
    heartbeat_thread.start()
    try:
        yield lease
    finally:
        released.set()
        heartbeat_thread.join()
        lease.file.delete()


def _wait_for_lease(folder: SharedPath, names: Sequence[str]) -> Lease:
    backoff_seconds = _INITIAL_BACKOFF_SECONDS
    while True:
        for name in names:
            if lease := _try_acquire_lease(folder, name):
                return lease
        time.sleep(backoff_seconds)
        backoff_seconds = min(backoff_seconds * 1.1, _MAX_BACKOFF_SECONDS)


def _try_acquire_lease(folder: SharedPath, name: str) -> Lease | None:
    leases = (Lease(folder, name, generation) for generation in itertools.count())
    lease = next(lease for lease in leases if not lease.revocation.exists())
    if not lease.file.create_if_absent():
        if lease.file.age_in_seconds() >= STALE_AFTER_SECONDS:
            lease.revocation.create_if_absent()
        return None
    if lease.revocation.exists():
        lease.file.delete()
        return None
    return lease
