"""Tests for the named corpus jobs and the pipeline on realistic, edge-case and empty tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerdock.llm import jobs, jobs_sql
from ledgerdock.llm.mixing import mix_sources
from ledgerdock.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, split_words
from tests.support import to_arrow_table, to_multiset, run_duckdb_query

JOBS = [
    jobs.group_near_duplicates,
    jobs.classify_quality,
    jobs.mix_to_weights,
    jobs.score_language_model,
    jobs.apply_line_rules,
    jobs.count_document_tokens,
    jobs.grade_toxicity,
    jobs.encode_documents,
]
CLASHING_NAMES = [
    "Score",
    "size",
    "key",
    "row",
    "node",
    "label",
    "toxic",
    "kept",
    "shard",
    "words",
    "line",
    "a.b c",
]


def write_tables(folder, texts):
    """Write synthetic documents and labels with null and duplicate IDs, and column names that collide with the operators'."""
    columns = {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        **dict.fromkeys(CLASHING_NAMES, "string"),
    }
    rows = [
        (n if n % 9 else None, text, [None, "web", "é"][n % 3], *CLASHING_NAMES)
        for n, text in enumerate(texts)
    ]
    labels = [
        (n, [1, 1, 0, None][n % 4], [0, 0, 0, None, 1][n % 5])
        for n in range(len(texts))
    ]
    pq.write_table(
        to_arrow_table(columns, rows + rows[:12]), folder / "documents.parquet"
    )
    label_columns = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
    pq.write_table(
        to_arrow_table(label_columns, labels + labels[:5]), folder / "labels.parquet"
    )
    return folder


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng) for _ in range(30)),
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 4_000),
    ]
    return write_tables(
        tmp_path_factory.mktemp(request.param), texts if request.param == "odd" else []
    )


def stage_by_stage(spark, folder):
    stage_outputs = [jobs.read_documents(spark, folder)]
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(materialize(stage(spark, stage_outputs[-1], folder)).rows)
    return [df.toArrow() for df in stage_outputs]


@pytest.fixture(scope="module")
def results(spark, folder):
    """Provide a function that returns a job's result. Jobs run concurrently, since one small job underuses the CPU."""
    with ThreadPoolExecutor(4) as pool:
        futures = {stage_by_stage: pool.submit(stage_by_stage, spark, str(folder))}
        for job in [corpus_pipeline.run, *JOBS]:
            futures[job] = pool.submit(
                lambda job: job(spark, str(folder)).toArrow(), job
            )
        yield lambda job: futures[job].result()


def to_row_multiset(table, *columns):
    return to_multiset(
        map(repr, row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_document(results, folder, job):
    assert to_row_multiset(results(job), "doc_id") == to_row_multiset(
        run_duckdb_query(folder, "SELECT doc_id FROM documents")
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.mix_to_weights, jobs_sql.DOCUMENT_AND_SOURCE_SIZES),
        (jobs.apply_line_rules, jobs_sql.TEXT_MEASURES),
        (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["sizes", "measures", "groups"],
)
def test_result_matches_reference_sql(results, folder, job, statement):
    expected = run_duckdb_query(folder, statement)
    assert (
        results(job).select(expected.column_names).schema.types == expected.schema.types
    )
    assert to_row_multiset(results(job), *expected.column_names) == to_row_multiset(
        expected
    )


def test_word_model_scores_match_reference_sql(results, folder):
    actual = results(jobs.score_language_model)
    held_out_ids = [
        n
        for n in actual["doc_id"].to_pylist()
        if n is not None and zlib.crc32(str(n).encode()) % 7 == 2
    ]
    assert actual.filter(actual["held_out"])["doc_id"].to_pylist() == held_out_ids
    held_out_sql = (
        f"CREATE TABLE held_out AS SELECT unnest({held_out_ids}::BIGINT[]) AS doc_id"
    )
    expected = run_duckdb_query(folder, f"{held_out_sql}; {jobs_sql.WORD_MODEL_SCORES}")
    sort_keys = [(name, "ascending") for name in expected.column_names]
    actual_rows, expected_rows = (
        table.select(expected.column_names).sort_by(sort_keys).to_pylist()
        for table in (actual, expected)
    )
    assert actual_rows == [pytest.approx(row) for row in expected_rows]


def test_mix_meets_source_targets_within_tolerance(results):
    rows = results(jobs.mix_to_weights).to_pylist()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert row["taken"] in [epochs * row["size"] for epochs in range(4)]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] + 1
        for source, target in targets.items()
    )


def test_reported_word_counts_match_shard_contents(spark, tmp_path, monkeypatch):
    def spy_mix_sources(*args, **kwargs):
        mixes.append(mix_sources(*args, **kwargs))
        return mixes[-1]

    rng = random.Random(2)
    mixes = []
    shard_word_counts = Counter()
    reported_word_counts = Counter()
    write_tables(
        tmp_path, [*(generate_prose(rng) for _ in range(60)), *EDGE_CASE_TEXTS]
    )
    monkeypatch.setattr(jobs, "mix_sources", spy_mix_sources)
    for row in jobs.mix_to_weights(spark, str(tmp_path)).collect():
        reported_word_counts[row.doc_id, row.source] += row.taken
    for row in mixes[-1].rows.collect():
        shard_word_counts[row.doc_id, row.source] += len(split_words(row.text))
    assert reported_word_counts == shard_word_counts


def test_each_stage_outputs_unmodified_rows_from_previous_stage(results):
    documents, non_toxic, high_quality, deduplicated, mixed, encoded = results(
        stage_by_stage
    )
    assert (
        documents.schema
        == non_toxic.schema
        == high_quality.schema
        == deduplicated.schema
        == mixed.schema
    )
    assert (
        to_row_multiset(documents)
        >= to_row_multiset(non_toxic)
        >= to_row_multiset(high_quality)
        >= to_row_multiset(deduplicated)
    )
    assert to_row_multiset(mixed) <= to_row_multiset(deduplicated) + to_row_multiset(
        deduplicated
    ) + to_row_multiset(deduplicated)
    texts = [text for text in deduplicated["text"].to_pylist() if text and text.strip()]
    assert len(texts) == len(set(texts))
    assert to_row_multiset(encoded, "doc_id") == to_row_multiset(mixed, "doc_id")
    assert all(encoded["round_trip"].to_pylist())
    assert to_row_multiset(results(corpus_pipeline.run)) == to_row_multiset(encoded)


@pytest.mark.parametrize("folder", ["sample"], indirect=True)
def test_filters_keep_clean_documents_and_drop_most_labelled_toxic_or_low_quality(
    results, folder
):
    retained_ids = set(results(stage_by_stage)[2]["doc_id"].to_pylist())
    labels = run_duckdb_query(
        folder, "SELECT doc_id, quality = 1 AND toxic = 0 AS clean FROM labels"
    ).to_pylist()
    confusion_matrix = Counter(
        (row["clean"], row["doc_id"] in retained_ids) for row in labels
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, False] >= 3 * confusion_matrix[False, True]
