"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns
from ledgerdock.llm.columns import sanitize_text


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text size in bytes for a sample."""

    rows: int
    text_bytes: int


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, limit: SampleLimit, seed: int = 0
) -> DataFrame:
    """Return a random sample of labelled documents as ``text``, ``label`` and the random sort key ``draw``.

    ``labels_df`` has ``doc_id`` and ``label``; rows with a null or no matching document are ignored. Examples are
    deduplicated by text and label. A text that exceeds the remaining byte budget is skipped, never truncated.
    Sampling uses only hashes and sizes, so no text outside the sample is shuffled.
    """
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "text")
    )
    valid_labels_df = (
        labels_df.selectExpr("doc_id", "int(label) AS label").dropna().distinct()
    )
    examples_df = texts_df.selectExpr(
        "doc_id", "draw", "octet_length(text) AS size"
    ).join(valid_labels_df, "doc_id")
    candidates_df = (
        examples_df.select("draw", "label", "size")
        .distinct()
        .orderBy("draw", "label")
        .limit(limit.rows)
    )

    selected, remaining_bytes = [], limit.text_bytes
    for example in candidates_df.collect():
        if example.size <= remaining_bytes:
            remaining_bytes -= example.size
            selected.append(example.asDict())
    schema = pa.schema({"draw": pa.int64(), "label": pa.int32(), "size": pa.int32()})
    selected_df = F.broadcast(
        docs_df.sparkSession.createDataFrame(pa.Table.from_pylist(selected, schema))
    )
    matched_df = texts_df.withColumn("size", F.octet_length("text")).join(
        selected_df, ["draw", "size"]
    )
    return matched_df.groupBy("draw", "label").agg(*named_columns(text="min(text)"))
