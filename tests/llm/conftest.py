from __future__ import annotations

import pytest

from feedweir.llm import key_filter, lookups
from feedweir.operators import skew


@pytest.fixture
def no_broadcasts(hot_keys, monkeypatch):
    """Treat every lookup as too large to broadcast, and every key as hot."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(key_filter, "MAX_KEYS_PER_WORD", -1)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)


@pytest.fixture
def full_filters(hot_keys, monkeypatch):
    """Route every lookup through a saturated Bloom filter that matches all rows."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    for name, value in {
        "WORDS": 1,
        "BITS_PER_KEY": 0,
        "MAX_KEYS_PER_WORD": 10**9,
    }.items():
        monkeypatch.setattr(key_filter, name, value)
