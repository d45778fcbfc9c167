"""Shared vocabulary fixture for the corpus tests."""

from __future__ import annotations

import pytest

from ledgerdock.llm.pieces import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
