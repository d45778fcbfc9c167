"""A supervised document quality classifier based on subword embeddings.

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is represented by the mean of
its embeddings and classified by a softmax layer. See Joulin et al., "Bag of tricks for efficient text classification",
EACL 2017.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    to_code_points,
    concat_ranges,
    reduce_segments,
    splitmix64,
    iter_chunk_slices,
)
from ledgerdock.llm.columns import (
    pack_rows,
    apply_chunked_udf,
    add_package_to_worker_path,
    unpack_rows,
    with_struct_fields,
)
from ledgerdock.llm.labelled import SampleLimit, sample_labelled_docs

CHAR_NGRAM_SIZES = (2, 3, 4)
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=16 * 2**20)

_Example = tuple[np.ndarray, np.ndarray]
"""A text's sparse feature vector: its distinct hash buckets and their relative frequencies."""


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and SGD hyperparameters. Training runs extra epochs if needed to reach ``min_steps``."""

    buckets: int = 2**19
    dimensions: int = 16
    epochs: int = 3
    min_steps: int = 5_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket logits (embeddings times output weights) and the output bias, for classes 0 and 1.

    The output layer is linear, so applying it before mean pooling gives the same scores from a much smaller model.
    """

    logits: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train with SGD on a sample from `sample_labelled_docs`, capped by ``limit``. Label 1 means high quality.

    Training runs in a single task, and only the model is collected. With no examples, the model scores every text 0.5.
    """
    shapes = {"logits": (training.buckets, 2), "bias": (2,)}

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
        texts = sample["text"].combine_chunks()
        examples = [
            example
            for chunk in iter_chunk_slices(texts)
            for example in _iter_examples(texts[chunk], training.buckets)
        ]
        model = _train_sgd(
            examples, (sample["label"].to_numpy() == 1).astype(int), training
        )
        return pa.table({name: [getattr(model, name).tobytes()] for name in shapes})

    add_package_to_worker_path(docs.sparkSession)
    sample = sample_labelled_docs(docs, labels, limit, training.seed)
    model_table = (
        sample.groupBy()
        .applyInArrow(fit, ", ".join(f"{name} binary" for name in shapes))
        .toArrow()
    )
    if not len(model_table):
        return QualityModel(*(np.zeros(shape, np.float32) for shape in shapes.values()))
    weights = {
        name: np.frombuffer(model_table[name][0].as_buffer(), np.float32)
        for name in shapes
    }
    return QualityModel(
        *(weights[name].reshape(shape) for name, shape in shapes.items())
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty texts are scored by the bias alone, and long texts are not truncated. Returns one row per input row
    and replaces existing columns with these names. Requires no shuffle and broadcasts two logits per bucket.
    """
    bucket_logits = docs.sparkSession.sparkContext.broadcast(model.logits)
    bias = model.bias

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            _softmax(_mean_vectors(texts, bucket_logits.value) + bias)[:, 1]
        )

    scored_df = with_struct_fields(
        docs,
        F.struct(apply_chunked_udf(predict_proba, "double", "text").alias("score")),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score at least ``threshold``, unchanged. An untrained model keeps all documents."""
    if not model.bias.any():
        return docs
    return unpack_rows(
        score_quality(pack_rows(docs, F.col("text")), model, threshold).filter(
            "predicted = 1"
        )
    )


def _word_features(
    words: EncodedWords, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each distinct word and the character n-grams of ``<word>``, with per-word offsets."""
    code_points, char_offsets = to_code_points(
        pc.binary_join_element_wise("<", words.distinct.cast(pa.string()), ">", "")
    )
    ngram_counts = {
        size: np.maximum(np.diff(char_offsets) - size + 1, 0)
        for size in CHAR_NGRAM_SIZES
    }
    offsets = lengths_to_offsets(1 + sum(ngram_counts.values()))
    features = np.empty(offsets[-1], np.uint64)
    features[offsets[:-1]] = hashes

    ngram_hashes = splitmix64(code_points)
    write_offsets = offsets[:-1] + 1
    for size in range(2, max(CHAR_NGRAM_SIZES) + 1):
        ngram_hashes = splitmix64(ngram_hashes[:-1], code_points[size - 1 :])
        if (counts := ngram_counts.get(size)) is not None:
            features[concat_ranges(write_offsets, counts)] = ngram_hashes[
                concat_ranges(char_offsets[:-1], counts)
            ]
            write_offsets = write_offsets + counts
    return (features % n_buckets).astype(np.intp), offsets


def _bigram_features(
    words: EncodedWords, hashes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the hash bucket of the bigram ending at each word. The first word is paired with a start-of-text marker.

    A bigram is hashed by the difference of its word hashes. All bigrams that repeat a word therefore share a bucket,
    so repetition is detected even for words not seen in training.
    """
    current = hashes[words.index]
    previous = np.roll(current, 1)
    previous[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    return (splitmix64(current - previous) % n_buckets).astype(np.intp)


def _mean_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean feature vector. Word and subword vectors are summed once per distinct word."""
    words = EncodedWords.of(texts)
    hashes = words.distinct_hashes()
    features, offsets = _word_features(words, hashes, len(vectors))
    word_sums = reduce_segments(
        np.add, vectors.take(features, axis=0).astype(float), offsets
    )
    bigram_vectors = vectors.take(_bigram_features(words, hashes, len(vectors)), axis=0)
    sums = reduce_segments(
        np.add, word_sums.take(words.index, axis=0) + bigram_vectors, words.bounds
    )
    counts = reduce_segments(np.add, np.diff(offsets)[words.index] + 1, words.bounds)
    return sums / np.maximum(counts, 1)[:, None]


def _iter_examples(texts: pa.Array, n_buckets: int) -> Iterator[_Example]:
    words = EncodedWords.of(texts)
    hashes = words.distinct_hashes()
    features, offsets = _word_features(words, hashes, n_buckets)
    bigrams = _bigram_features(words, hashes, n_buckets)
    sizes = np.diff(offsets)
    for start, stop in pairwise(words.bounds):
        word_ids = words.index[start:stop]
        doc_features = np.concatenate(
            [
                features[concat_ranges(offsets[word_ids], sizes[word_ids])],
                bigrams[start:stop],
            ]
        )
        buckets, counts = np.unique(doc_features, return_counts=True)
        yield buckets.astype(np.int32), (counts / max(len(doc_features), 1)).astype(
            np.float32
        )


def _train_sgd(
    examples: list[_Example], labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    """Minimize cross-entropy one example at a time, with a learning rate that decays linearly to zero.

    Embedding updates are scaled so that the mean embedding moves equally far for long and short texts.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    output_weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(training.epochs, -(-training.min_steps // len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])

    for step, example_index in enumerate(order):
        lr = training.learning_rate * (1 - step / len(order))
        buckets, freqs = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output_weights + bias)
        error[labels[example_index]] -= 1
        if len(buckets):
            embeddings[buckets] = vectors - np.outer(
                freqs * (lr / (freqs @ freqs)), output_weights @ error
            )
        output_weights -= lr * np.outer(mean, error)
        bias -= lr * error
    return QualityModel(embeddings @ output_weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
