"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

COLUMNS = {"doc_id": "bigint", "text": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "ÄÖ ß İ 漢字 😀 é     ▁ \x00 \x1c",
    "a a a a a a a a a a a a",
    "x" * 3_000,
]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_lines: int = 4) -> str:
    """Generate random text with one sentence per line."""
    return "\n".join(
        f"{' '.join(generate_words(rng, rng.randint(6, 16))).capitalize()}."
        for _ in range(num_lines)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return frame(spark, COLUMNS, enumerate(texts))


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a labels DataFrame from ``(doc_id, label)`` pairs."""
    return frame(spark, {"doc_id": "bigint", "label": "int"}, rows)


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts ordered by ``sort_key``, which must not contain nulls."""
    return df.toArrow().sort_by(sort_key).to_pylist()
