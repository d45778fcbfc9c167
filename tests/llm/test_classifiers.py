"""Tests for the quality and toxicity classifiers on held-out texts. The junk and toxic texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerdock.llm.labelled import SampleLimit, sample_labelled_docs
from ledgerdock.llm.quality_classifier import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from ledgerdock.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_words,
    labels,
    generate_prose,
)
from tests.support import to_multiset, frame

SMALL_MODEL = TrainingConfig(buckets=2**14, min_steps=2_000)
INSULTS_BY_GRADE = {
    1: ["dolt", "oaf"],
    2: ["wretch", "knave"],
    3: ["blackguard", "scoundrel"],
}


def generate_junk_text(rng):
    words = generate_words(rng, 30)
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words[:3] * 12))]
    )


def generate_toxic_text(rng, insults):
    words = generate_prose(rng).split(" ")
    for insult in insults:
        words.insert(
            rng.randrange(len(words)),
            rng.choice([insult, f"{insult.upper()}!", f"«{insult}»"]),
        )
    return " ".join(words)


def test_sampling_deduplicates_and_respects_limits_without_truncating_texts(spark):
    rows = (
        [(n, "copy") for n in range(50)]
        + [(50 + n, f"text {n:02}") for n in range(40)]
        + [(99, "x" * 500)] * 2
    )
    docs_df = frame(spark, COLUMNS, rows)
    labels_df = labels(spark, [(n, 1) for n in [*range(200), 7, None]] + [(3, None)])
    full_sample_df = sample_labelled_docs(docs_df, labels_df, SampleLimit(100, 10_000))
    assert to_multiset(full_sample_df.select("text", "label")) == to_multiset(
        {(text, 1) for _, text in rows}
    )
    assert sample_labelled_docs(docs_df, labels_df, SampleLimit(5, 10_000)).count() == 5
    assert {
        row.text
        for row in sample_labelled_docs(
            docs_df, labels_df, SampleLimit(100, 300)
        ).collect()
    } == {text for _, text in rows[:-2]}


def test_quality_model_generalizes_to_held_out_texts(spark):
    rng = random.Random(1)
    true_labels = [int(rng.random() < 0.75) for _ in range(400)]
    docs_df = documents(
        spark,
        [
            generate_prose(rng) if label else generate_junk_text(rng)
            for label in true_labels
        ],
    )
    labels_df = labels(spark, list(enumerate(true_labels))[:300])
    model = fit_quality_model(docs_df, labels_df, training=SMALL_MODEL)

    scored = collect_sorted(score_quality(docs_df, model))
    assert (
        np.mean(
            [
                row["predicted"] == label
                for row, label in zip(scored[300:], true_labels[300:])
            ]
        )
        >= 0.97
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored)
    expected_ids = [row["doc_id"] for row in scored if row["predicted"]]
    assert [
        row["doc_id"] for row in collect_sorted(drop_low_quality(docs_df, model))
    ] == expected_ids
    assert np.array_equal(
        fit_quality_model(
            docs_df.repartition(5), labels_df, training=SMALL_MODEL
        ).logits,
        model.logits,
    )


def test_quality_score_covers_full_length_of_long_text(spark):
    rng = random.Random(2)
    texts = [
        generate_junk_text(rng) if doc_id % 2 else generate_prose(rng)
        for doc_id in range(100)
    ]
    labels_df = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(100)])
    model = fit_quality_model(documents(spark, texts), labels_df, training=SMALL_MODEL)
    clean_prefix = generate_prose(rng, 200)
    junk_suffix = " | ".join(generate_words(rng, 30_000))
    scored = collect_sorted(
        score_quality(
            documents(spark, [clean_prefix, clean_prefix + junk_suffix]), model
        )
    )
    assert [row["predicted"] for row in scored] == [1, 0]


def test_models_fitted_without_labels_keep_all_documents(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    empty_labels_df = labels(spark, [])
    quality_model = fit_quality_model(docs_df, empty_labels_df, training=SMALL_MODEL)
    toxicity_model = fit_toxicity_model(docs_df, empty_labels_df)
    assert {
        row["score"] for row in collect_sorted(score_quality(docs_df, quality_model))
    } == {0.5}
    assert {
        row["severity"]
        for row in collect_sorted(score_toxicity(docs_df, toxicity_model))
    } == {0}
    assert to_multiset(
        drop_toxic(drop_low_quality(docs_df, quality_model), toxicity_model)
    ) == to_multiset(docs_df)


def test_toxicity_model_learns_ordinal_grades_with_increasing_thresholds(spark):
    rng = random.Random(3)
    grades = rng.choices(range(4), (6, 1, 1, 1), k=600)
    docs_df = documents(
        spark,
        [
            generate_toxic_text(
                rng, rng.sample(INSULTS_BY_GRADE.get(grade, []), grade > 0)
            )
            for grade in grades
        ],
    )
    model = fit_toxicity_model(docs_df, labels(spark, list(enumerate(grades))[:450]))
    assert np.all(np.diff(model.thresholds) > 0)

    held_out = collect_sorted(score_toxicity(docs_df, model))[450:]
    assert [row["grade"] for row in held_out] == grades[450:]
    assert [row["severity"] for row in held_out] == pytest.approx(grades[450:], abs=0.3)
    assert [row["toxic"] for row in held_out] == [grade > 0 for grade in grades[450:]]


def test_toxicity_model_infers_grades_from_binary_labels_and_detects_insults_in_long_texts(
    spark,
):
    rng = random.Random(4)
    insults = [word for words in INSULTS_BY_GRADE.values() for word in words]
    insult_counts = rng.choices((0, 1, 3, 6), (9, 1, 1, 1), k=500)
    docs_df = documents(
        spark,
        [
            generate_toxic_text(rng, rng.sample(insults, count))
            for count in insult_counts
        ],
    )
    model = fit_toxicity_model(
        docs_df,
        labels(
            spark,
            [(doc_id, int(count > 0)) for doc_id, count in enumerate(insult_counts)],
        ),
    )

    long_text = generate_prose(rng, 3_000)
    held_out_df = documents(
        spark,
        [None, long_text, f"{long_text} scoundrels", generate_toxic_text(rng, insults)],
    )
    empty, clean, mild, severe = collect_sorted(score_toxicity(held_out_df, model))
    assert (
        empty["severity"]
        <= clean["severity"]
        < 0.2
        < mild["severity"]
        < severe["severity"] - 1
    )
    assert [
        row["doc_id"] for row in collect_sorted(drop_toxic(held_out_df, model))
    ] == [0, 1]


def test_toxicity_model_is_robust_to_many_near_duplicates_of_long_toxic_text(spark):
    rng = random.Random(5)
    insults = [word for words in INSULTS_BY_GRADE.values() for word in words]
    true_labels = [int(rng.random() < 0.15) for _ in range(1_500)]
    texts = [
        generate_toxic_text(rng, rng.sample(insults, label)) for label in true_labels
    ]
    long_text = " ".join("".join(generate_words(rng, 2)) for _ in range(5_000))
    docs_df = documents(spark, [*texts, *(f"{long_text} dolt {i}" for i in range(200))])
    model = fit_toxicity_model(
        docs_df, labels(spark, list(enumerate(true_labels + [1] * 200))[300:])
    )

    scored = collect_sorted(score_toxicity(docs_df, model))
    assert [int(row["toxic"]) for row in scored[:300]] == true_labels[:300]
    assert all(row["toxic"] for row in scored[1_500:])
