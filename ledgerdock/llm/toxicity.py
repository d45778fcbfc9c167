"""Toxicity grading with cumulative-link ordinal regression over sparse text features.

A text's features are the terms it contains: lowercased alphanumeric tokens and their stems. The term weights sum to a
latent score, and ``P(grade > k) = sigmoid(latent - thresholds[k])`` with increasing thresholds.
See McCullagh, "Regression models for ordinal data", 1980. Weights are non-negative, so adding harmless text cannot
lower the score of toxic content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns
from ledgerdock.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    list_array,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    iter_chunk_slices,
    struct_array,
)
from ledgerdock.llm.columns import (
    map_batches,
    pack_rows,
    apply_chunked_udf,
    unpack_rows,
    with_struct_fields,
)
from ledgerdock.llm.labelled import SampleLimit, sample_labelled_docs
from ledgerdock.scratch import Materialized, materialize, scratch_scope

STEM_LENGTHS = (4, 5, 7)
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=50_000, text_bytes=64 * 2**20)

# A term is a toxicity marker if at least this fraction of the examples containing it are labelled toxic.
_MARKER_SHARE = 0.9


@dataclass(frozen=True)
class TrainingConfig:
    """The number of grades, feature selection settings and optimizer hyperparameters.

    A term is selected if its G statistic is at least ``min_evidence``. Its L1 penalty equals ``penalty`` at that cutoff
    and falls with the inverse square of the statistic, so a clearly toxic term gets enough weight to flag a text alone.
    """

    grades: int = 4
    min_evidence: float = 10.0
    penalty: float = 1.0
    steps: int = 600
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each term, and the increasing thresholds between grades."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a sample from `sample_labelled_docs`, capped by ``limit``. Labels are grades, where 0 is non-toxic.

    If the labels are binary, toxic examples are assigned grades above 0 by their number of marker terms. With no toxic
    examples, the model never predicts toxic. Texts are collected only as the IDs of their selected terms.
    """
    with scratch_scope():
        sample = materialize(
            sample_labelled_docs(docs, labels, limit, training.seed),
            flagged="count_if(label > 0)",
        )
        if not sample.measures["flagged"]:
            return ToxicityModel(
                pa.array([], pa.string()),
                np.zeros(0),
                np.full(training.grades - 1, np.inf),
            )
        terms, g_stats = _select_significant_terms(sample, training)
        term_ids = apply_chunked_udf(
            lambda texts: list_array(*_extract_document_terms(texts, terms)[1:]),
            "array<bigint>",
            "text",
        )
        examples = sample.rows.select("draw", "label", term_ids.alias("held")).toArrow()

    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    term_ids = pc.list_flatten(examples["held"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(examples["held"]).to_numpy())
    grades = examples["label"].to_numpy().clip(0, training.grades - 1)
    if grades.max() == 1:
        grades = _assign_grades_by_markers(term_ids, offsets, grades, training.grades)
    penalties = training.penalty * (training.min_evidence / g_stats) ** 2
    weights, thresholds = _fit_ordinal_regression(
        term_ids, offsets, grades, penalties, training
    )
    return ToxicityModel(
        terms.filter(pa.array(weights > 0)), weights[weights > 0], thresholds
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade`` (the median grade), ``toxic_probability`` and ``toxic``.

    A text is toxic if the probability of a grade above 0 is at least ``threshold``. Texts with none of the model's
    terms, including null or empty texts, have a latent score of 0. Returns one row per input row and replaces existing
    columns with these names. Requires no shuffle.
    """

    def predict(texts: pa.Array) -> pa.Array:
        _, term_ids, offsets = _extract_document_terms(texts, model.terms)
        p_above = _sigmoid(
            reduce_segments(np.add, model.weights[term_ids], offsets)[:, None]
            - model.thresholds
        )
        return struct_array(
            severity=p_above.sum(axis=1),
            grade=(p_above >= 0.5).sum(axis=1, dtype=np.int32),
            toxic_probability=p_above[:, 0],
            toxic=p_above[:, 0] >= threshold,
        )

    schema = "severity double, grade int, toxic_probability double, toxic boolean"
    return with_struct_fields(docs, apply_chunked_udf(predict, schema, "text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the non-toxic documents, unchanged."""
    return unpack_rows(
        score_toxicity(pack_rows(docs, F.col("text")), model, threshold).filter(
            "NOT toxic"
        )
    )


def _extract_document_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (``terms``, or all terms found), each text's distinct term IDs, and per-text offsets."""
    words = EncodedWords.of(texts)
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.distinct.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    tokens = token_lists.flatten()
    stems = [
        pc.utf8_replace_slice(tokens, length, 2**31, "*") for length in STEM_LENGTHS
    ]
    candidate_terms = pa.concat_arrays([tokens, *stems])
    terms = candidate_terms.unique() if terms is None else terms

    candidate_ids = (
        pc.index_in(candidate_terms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(tokens))
        .T
    )
    is_valid = (candidate_ids >= 0) & (
        pc.utf8_length(tokens).to_numpy()[:, None] >= (1, *STEM_LENGTHS)
    )
    terms_per_word = reduce_segments(
        np.add, is_valid.sum(axis=1), token_lists.offsets.to_numpy()
    )
    counts = terms_per_word[words.index]
    term_ids = candidate_ids[is_valid][
        concat_ranges(lengths_to_offsets(terms_per_word)[words.index], counts)
    ]
    doc_term_pairs = np.sort(
        np.repeat(offsets_to_segment_ids(words.bounds), counts) << 32 | term_ids
    )
    doc_term_pairs = doc_term_pairs[is_run_start(doc_term_pairs)]
    return (
        terms,
        doc_term_pairs & 0xFFFFFFFF,
        np.searchsorted(doc_term_pairs, np.arange(len(texts) + 1) << 32),
    )


def _select_significant_terms(
    sample: Materialized, training: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return all terms that are significantly more common in toxic examples, and their G statistics."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for chunk in iter_chunk_slices(batch["text"]):
            terms, term_ids, offsets = _extract_document_terms(batch["text"][chunk])
            is_toxic = np.repeat(batch["label"][chunk].to_numpy() > 0, np.diff(offsets))
            counts = [
                np.bincount(term_ids[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.table([terms, *counts], ["term", "toxic", "harmless"])

    toxic_rate = sample.measures["flagged"] / (sample.row_count + 1)
    expected = {
        "toxic": f"{toxic_rate!r}D * (toxic + harmless)",
        "harmless": f"{1 - toxic_rate!r}D * (toxic + harmless)",
    }
    g_stat_expr = " + ".join(
        f"if({col} = 0, 0, 2 * {col} * ln({col} / ({expr})))"
        for col, expr in expected.items()
    )
    significant_terms = (
        map_batches(
            sample.rows, count_terms, "term string, toxic bigint, harmless bigint"
        )
        .groupBy("term")
        .agg(*named_columns(toxic="sum(toxic)", harmless="sum(harmless)"))
        .withColumn("evidence", F.expr(g_stat_expr))
        .filter(f"toxic > {expected['toxic']} AND evidence >= {training.min_evidence}")
        .select("term", "evidence")
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    return (
        significant_terms["term"].combine_chunks().cast(pa.string()),
        significant_terms["evidence"].to_numpy(),
    )


def _assign_grades_by_markers(
    term_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bin toxic examples into the grades above 0 by quantile of marker count; more markers give a higher grade."""
    is_marker = np.bincount(
        term_ids, labels[offsets_to_segment_ids(offsets)]
    ) >= _MARKER_SHARE * np.bincount(term_ids)
    marker_counts = reduce_segments(np.add, is_marker[term_ids].astype(int), offsets)
    bin_edges = np.quantile(
        marker_counts[labels > 0], np.arange(1, n_grades - 1) / (n_grades - 1)
    )
    return labels * (1 + np.searchsorted(bin_edges, marker_counts))


def _fit_ordinal_regression(
    term_ids: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    penalties: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood, using projected gradient descent with Adam steps.

    The parameters are the term weights and the gaps between consecutive thresholds, starting from 0. Clipping the
    parameters to their lower bounds keeps the thresholds ordered.
    """
    example_ids = offsets_to_segment_ids(offsets)
    gaps = slice(len(penalties), None)
    lower_bounds = np.concatenate(
        [np.zeros_like(penalties), np.full(training.grades - 1, 0.01)]
    )
    parameters = np.ceil(lower_bounds)
    first_moment = np.zeros_like(lower_bounds)
    second_moment = np.zeros_like(lower_bounds)

    for step in range(training.steps):
        edges = np.concatenate([[-np.inf], parameters[gaps].cumsum(), [np.inf]])
        lower, upper = edges[grades], edges[grades + 1]
        latent = reduce_segments(np.add, parameters[term_ids], offsets)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = _sigmoid(lower - latent) + gap_term
        grad_upper = -_sigmoid(latent - upper) - gap_term
        grad_edges = np.bincount(grades, grad_lower, len(edges)) + np.bincount(
            grades + 1, grad_upper, len(edges)
        )
        grad_weights = penalties - np.bincount(
            term_ids, (grad_lower + grad_upper)[example_ids], len(penalties)
        )
        gradient = np.concatenate([grad_weights, grad_edges[-2:0:-1].cumsum()[::-1]])

        first_moment += (gradient - first_moment) / min(step + 1, 10)
        second_moment += (gradient**2 - second_moment) / min(step + 1, 30)
        lr = training.learning_rate * (1 - step / training.steps)
        parameters = np.maximum(
            parameters - lr * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return parameters[: len(penalties)], parameters[gaps].cumsum()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
