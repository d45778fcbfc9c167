"""Tests for line-level text cleaning. All pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from ledgerdock.llm.line_rules import clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SAMPLE_TEXT = "The ferry left at dawn, and nobody on the quay said a word. [1]\n\n“Will it rain?”\r\nОн ушёл. 雨が降る。"


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "c\n", "\n", " \n", "#<é>\r\n", " "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 8)], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_prose(rng, 5_000) + SAMPLE_TEXT * 2,
    ]
    rows = collect_sorted(clean_lines(documents(spark, texts)))
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_each_rule_removes_only_matching_lines(spark):
    rule_by_line = {
        "Home | News | About us | Contact.": "navigation",
        "» Read more...": "navigation",
        "© 2020 Nobody. All Rights Reserved.": "boilerplate",
        "BUY NOW AND WIN BIG!": "boilerplate",
        "cheap cheap cheap cheap shoes.": "boilerplate",
        "a line that just stops": "punctuation",
        "so### much$$$ noise***.": "punctuation",
    }
    rows = collect_sorted(
        clean_lines(
            documents(spark, [f"{line}\n{SAMPLE_TEXT}" for line in rule_by_line])
        )
    )
    assert [
        [rule for rule in set(rule_by_line.values()) if row[f"n_{rule}_lines"]]
        for row in rows
    ] == [[rule] for rule in rule_by_line.values()]
    assert {(row["clean_text"], row["kept"]) for row in rows} == {(SAMPLE_TEXT, True)}


def test_rejects_document_when_most_text_is_removed(spark):
    menus = [
        " | ".join(f"Page{row}{column}" for column in range(6)) for row in range(4)
    ]
    texts = [
        SAMPLE_TEXT,
        "\n".join([menus[0], SAMPLE_TEXT]),
        "\n".join([*menus, SAMPLE_TEXT]),
        None,
        generate_prose(random.Random(2), 5_000),
    ]
    cleaned_df = clean_lines(documents(spark, texts))
    assert [round(row["lost_share"], 1) for row in collect_sorted(cleaned_df)] == [
        0,
        0.4,
        0.7,
        0,
        0,
    ]
    assert [row["doc_id"] for row in collect_sorted(cleaned_df.filter("kept"))] == [
        0,
        1,
        4,
    ]
