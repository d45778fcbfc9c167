"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.plans import (
    file_checks,
    integrity,
    loads,
    merges,
    monitoring,
    reports,
    screening,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        loads,
        merges,
        file_checks,
        monitoring,
        integrity,
        reports,
        streams,
        screening,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
"""All public functions defined in the job modules, keyed by name."""
