"""Named corpus jobs. Each takes a SparkSession and a folder of tables, and applies one operator to a whole table.

The folder contains ``documents`` (doc_id, text, source) and, for the classifiers, ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns
from ledgerdock.llm.columns import WORD_COUNT
from ledgerdock.llm.line_rules import clean_lines
from ledgerdock.llm.lm_scoring import score_with_context_tree
from ledgerdock.llm.mixing import Source, explode_copies, mix_sources
from ledgerdock.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from ledgerdock.llm.piece_sampling import sample_segmentations
from ledgerdock.llm.pieces import Vocabulary
from ledgerdock.llm.quality_classifier import fit_quality_model, score_quality
from ledgerdock.llm.token_counts import count_tokens
from ledgerdock.llm.toxicity import fit_toxicity_model, score_toxicity


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the labels table from ``folder``, returning ``doc_id`` and the ``kind`` column as ``label``."""
    return spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", F.col(kind).alias("label")
    )


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding a quarter out of training to measure accuracy."""
    docs_df = read_documents(spark, folder)
    held_out = _is_held_out(folds=4)
    model = fit_quality_model(
        docs_df, read_labels(spark, folder, "quality").filter(~held_out)
    )
    return score_quality(docs_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by `rotating_weights` and report how many words each document contributes to the shards.

    Word counts come from the text in the shards. Duplicate rows split their sampled copies evenly, as in the mix.
    """
    docs_df = read_documents(spark, folder).select("doc_id", "text", "source")
    mix = mix_sources(docs_df, rotating_weights)
    doc_cols = named_columns(
        document="struct(doc_id, source, xxhash64(text) AS text_hash)", size=WORD_COUNT
    )
    input_df = (
        docs_df.select(*doc_cols)
        .groupBy("document", "size")
        .agg(*named_columns(copies="count(*)", sharers="count(*)"))
    )
    sampled_df = (
        mix.rows.select(*doc_cols)
        .groupBy("document")
        .agg(*named_columns(words="first(size)", takings="count(*)"))
    )
    targets_df = F.broadcast(mix.targets.withColumnRenamed("source", "targeted"))
    sampled_words_expr = (
        "nvl(words * ((takings + sharers - copy) div sharers), 0) AS taken"
    )
    return (
        explode_copies(input_df.join(sampled_df, "document", "left"))
        .join(targets_df, F.expr("document.source <=> targeted"))
        .selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words_expr,
            "document.source",
        )
    )


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models trained on six sevenths of the corpus, to surface outliers."""
    return score_with_context_tree(read_documents(spark, folder), _is_held_out(folds=7))


def apply_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that pass line-level cleaning, and return the metrics behind each decision."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    removal_cols = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )
    return clean_lines(read_documents(spark, folder)).select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        read_documents(spark, folder), SimilarityConfig(percent=85)
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document to estimate training cost."""
    counts_df = count_tokens(read_documents(spark, folder), Vocabulary.load())
    return counts_df.select("doc_id", "n_tokens", "n_pre_tokens", "log_prob")


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the toxicity labels, score each document's expected severity, and flag non-toxic documents as kept."""
    docs_df = read_documents(spark, folder)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, read_labels(spark, folder, "toxic"))
    )
    return scored_df.selectExpr(
        "doc_id", "severity", "grade", "toxic_probability", "toxic", "NOT toxic AS kept"
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample distinct segmentations of every document, and check that each decodes to the original text."""
    encoded_df = sample_segmentations(read_documents(spark, folder), Vocabulary.load())
    return encoded_df.select("doc_id", "segmentations", "round_trip")


def _is_held_out(folds: int) -> Column:
    """Flag one of ``folds`` folds by the CRC-32 of the id, which other tools can reproduce. A null id is in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {folds} <=> 2")
