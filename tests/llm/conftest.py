"""Fixtures for the corpus operator tests."""

import pytest
import tiktoken

from parcelpledge.llm import exchange
from parcelpledge.llm.vocabulary import read_ranks
from tests.llm.corpus import build_tiktoken_encoder


@pytest.fixture
def small_blocks(monkeypatch):
    """Partition even a tiny corpus into many blocks to force data exchange between them."""
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 4_000)


@pytest.fixture
def relays(small_blocks, monkeypatch):
    """Route messages between blocks through relays, as happens at terabyte scale."""
    monkeypatch.setattr(exchange, "MOST_DIRECT_DESTINATIONS", 1)


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()


@pytest.fixture(scope="session")
def merging_encoder(ranks) -> tiktoken.Encoding:
    return build_tiktoken_encoder(ranks)
