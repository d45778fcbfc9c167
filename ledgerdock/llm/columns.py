"""Column expressions for documents, and Arrow UDF wrappers for running NumPy code on executors."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.sql import string_literal
from ledgerdock.llm.arrays import TEXT_CHUNK_BYTES, iter_chunk_slices

WORD_PATTERN = string_literal(r"[^\x20\x09-\x0D]+")
"""Regex that matches a word, quoted as a SQL literal."""

WORD_COUNT = f"bigint(regexp_count(nvl(string(text), ''), {WORD_PATTERN}))"


def sanitize_text(text_col: Column | str = "text") -> Column:
    """Coalesce null text to an empty string and replace invalid UTF-8 byte sequences."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def bind_once(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    The optimizer may inline a plain column into a loop and re-evaluate it on every iteration.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Using ``explode`` ensures it is evaluated once, even under a filter."""
    alias = f"record_{uuid.uuid4().hex}"
    struct_df = df.select("*", F.explode(F.array(struct_col)).alias(alias))
    return struct_df.withColumns(
        {field: F.col(alias)[field] for field in struct_df.schema[alias].dataType.names}
    ).drop(alias)


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct alongside ``extra_cols`` to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the struct created by `pack_rows` and add ``extra_cols``, replacing any columns with the same names."""
    alias_to_name = {f"{name}_{uuid.uuid4().hex}": name for name in extra_cols}
    unpacked_df = df.select(
        "row.*", *(F.col(name).alias(alias) for alias, name in alias_to_name.items())
    )
    return unpacked_df.drop(*extra_cols).withColumnsRenamed(alias_to_name)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's driver-side location to the workers' ``PYTHONPATH``. Remote executors need ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def apply_chunked_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column,
    slab_bytes: int = TEXT_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the sanitized text and ``extra_cols``, in chunks of about ``slab_bytes``."""
    add_package_to_worker_path(SparkSession.active())

    def process_batch(*batch: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(batch[0], slab_bytes)
        results = pa.concat_arrays(
            [func(*(column[chunk] for column in batch)) for chunk in chunks]
        )
        _release_memory()
        return results

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text_col), *extra_cols)


def apply_chunked_iterator_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    extra_col: Column,
) -> Column:
    """Like `apply_chunked_udf`, but yields smaller chunks one at a time, for outputs much larger than their input."""
    add_package_to_worker_path(SparkSession.active())

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, extras in batches:
            yield from (
                func(texts[chunk], extras[chunk])
                for chunk in iter_chunk_slices(texts, TEXT_CHUNK_BYTES // 4)
            )
            _release_memory()

    return F.arrow_udf(process_batches, return_type)(sanitize_text(text_col), extra_col)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch and return the output as a DataFrame."""
    add_package_to_worker_path(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in func(batch):
                yield from table.to_batches(max_chunksize=100_000)
            _release_memory()

    return df.mapInArrow(process_batches, schema)


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and Arrow and malloc would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
