"""Tests for polynomial prefix hashes, verified against direct string comparisons."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerdock.llm.fingerprints import (
    POLYNOMIALS,
    PrefixHashes,
    common_extension,
    fingerprint,
    fingerprint_similarity,
    overlap,
    spans_equal,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import frame

PAIR_COLUMNS = {"a": "string", "b": "string"}


def test_span_hash_matches_polynomial_at_any_offset():
    hashes = PrefixHashes(pa.array(["x😀\x00é", "", "…😀\x00é…"])).of_spans(
        np.array([1, 5]), np.array([3, 3])
    )
    for row, (prime, base) in zip(hashes, POLYNOMIALS):
        assert set(row) == {
            sum((ord(char) + 1) * base**i for i, char in enumerate("😀\x00é")) % prime
        }


def test_common_extension_and_spans_equal_match_direct_comparison(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices("a😀", (9, 1), k=rng.randint(1, 40))) for _ in range(20)),
    ]
    int_values = [None, -1, *range(30)]
    rows = [
        (*rng.choices(texts, k=2), *rng.choices(int_values, k=3)) for _ in range(2_000)
    ]
    rows.append(("ab" * 600_000 + "c", "b" + "ab" * 600_000, 2, 1, 10**6))
    span_args = "a", F.col("i"), "b", F.col("j")
    result_df = frame(
        spark, {**PAIR_COLUMNS, "i": "int", "j": "bigint", "n": "int"}, rows
    ).select("*", common_extension(*span_args), spans_equal(*span_args, F.col("n")))
    for a, b, i, j, length, extension, is_equal in result_df.collect():
        a, b = a or "", b or ""
        in_bounds = i in range(len(a) + 1) and j in range(len(b) + 1)
        assert extension == (len(commonprefix([a[i:], b[j:]])) if in_bounds else 0)
        assert is_equal == (in_bounds and length in range(extension + 1))


def test_similarity_is_close_lower_bound_on_common_prefix_and_suffix_ratio(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, num_lines) for num_lines in (1, 5, 40, 20_000)),
    ]
    pairs = [(a, b) for a in texts[:-1] for b in texts[:-1]]
    for text in filter(None, texts):
        offset = rng.randrange(len(text))
        pairs += [
            (text, f"{text[:offset]}§"),
            (f"§{text[offset:]}", text),
            (text, f"{text[:offset]}§{text[offset + 1 :]}"),
        ]
    fingerprints_df = frame(spark, PAIR_COLUMNS, pairs).select(
        "*", fingerprint("a").alias("x"), fingerprint("b").alias("y")
    )

    for a, b, x, y, similarity in fingerprints_df.select(
        "*", fingerprint_similarity("x", "y")
    ).collect():
        a, b = a or "", b or ""
        assert (x == y) == (a == b) == (similarity == 1)
        assert len(x) < 2_500
        if a != b:
            shared_chars = min(
                len(commonprefix([a, b])) + len(commonprefix([a[::-1], b[::-1]])),
                len(a),
                len(b),
            )
            assert (
                8 / 9 * shared_chars - 1e-6
                <= similarity * max(len(a), len(b))
                <= shared_chars + 1e-6
            )
    assert (
        fingerprints_df.select(fingerprint_similarity("x", F.lit(None))).first()[0]
        is None
    )


def test_overlap_counts_shared_spans_at_any_offset(spark):
    def count_shared_chars(text, other):
        spans = [
            range(start, start + 16)
            for start in range(len(text) - 15)
            if text[start : start + 16] in other
        ]
        prefix_len = len(commonprefix([text, other]))
        suffix_len = len(commonprefix([text[::-1], other[::-1]]))
        return len(
            set().union(
                range(prefix_len), range(len(text) - suffix_len, len(text)), *spans
            )
        )

    rng = random.Random(3)
    body = generate_prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("a😀", (9, 1), k=rng.randint(1, 60))) for _ in range(20)),
    ]
    pairs = [
        (f"<{body}>", f"[[{body}]"),
        (body, f"{body[900:]}§{body[:900]}"),
        (body, body * 3),
    ]
    pairs += [(a, b) for a in texts for b in texts]
    rows = frame(spark, PAIR_COLUMNS, pairs).select("*", overlap("a", "b")).collect()
    for a, b, actual in rows:
        a, b = a or "", b or ""
        assert actual == (
            min(count_shared_chars(a, b), count_shared_chars(b, a))
            / max(len(a), len(b))
            if a or b
            else 1
        )
    assert {(a, b): actual for a, b, actual in rows}[pairs[0]] > 0.99
