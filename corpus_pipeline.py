"""Training corpus pipeline: filter toxic and low-quality documents, deduplicate, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.llm.jobs import read_documents, read_labels, rotating_weights
from ledgerdock.llm.mixing import mix_sources
from ledgerdock.llm.near_duplicates import drop_near_duplicates
from ledgerdock.llm.piece_sampling import sample_segmentations
from ledgerdock.llm.pieces import Vocabulary
from ledgerdock.llm.quality_classifier import drop_low_quality, fit_quality_model
from ledgerdock.llm.toxicity import drop_toxic, fit_toxicity_model
from ledgerdock.scratch import create_scratch_folder, scratch_scope
from ledgerdock.shared_path import SharedPath


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_labels(spark, sf_dir, "toxic"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents classified as low quality."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, in shuffled shards. A document appears once per time it is sampled."""
    packed_df = docs.selectExpr("doc_id", "text", "source", "struct(*) AS document")
    return mix_sources(packed_df, rotating_weights).rows.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with distinct sampled subword segmentations."""
    return sample_segmentations(docs, Vocabulary.load()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor reruns only
    that executor's tasks. A stage's scratch space and the previous checkpoint are deleted once its output is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.mode("append").parquet(checkpoint_dir)
        if previous_dir:
            SharedPath(spark, previous_dir).delete()
        docs = spark.read.schema(result_df.schema).parquet(checkpoint_dir)
        previous_dir = checkpoint_dir
    return docs
