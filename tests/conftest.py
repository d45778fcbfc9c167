"""Shared fixtures: the Spark session, a per-test warehouse, and input table directories for jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerdock.session import build_session
from ledgerdock.storage.warehouse import Warehouse
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import get_physical_plan, watching_writes


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session tuned for many small jobs.

    The session time zone observes DST and is far from UTC, because results must not depend on it.
    """
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.default.parallelism": "3",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Provide a function that overrides session config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: Mapping[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write in the test, including writes to scratch storage."""
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        yield plans


class _TableFolders(dict):
    """Resolves the sample directory lazily, so only tests that use it require ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> Path:
        return {"sample": Path(os.environ["TEST_DATA_DIR"], "sf0.001")}[name]


@pytest.fixture(scope="session")
def table_folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, Path]:
    """Provide input table directories: a realistic sample, an edge-case dataset, and an empty dataset."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    return _TableFolders(
        odd=write_edge_case_tables(edge_case_dir), empty=write_empty_tables(empty_dir)
    )
