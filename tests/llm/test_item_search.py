"""Test items in documents: the fingerprint search against all windows, over stretches and in bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np

from acctlake.llm import decontamination
from acctlake.llm.decontamination import ItemIndex, plain_words, shingles, similarity

VOCABULARY = np.array([f"w{i}" for i in range(3_000)])


def altered(rng, words: list[str]) -> list[str]:
    """The words with a few of them replaced or left out."""
    out = list(words)
    for _ in range(rng.integers(0, 1 + max(1, len(words) // 40))):
        at = rng.integers(len(out))
        out[at:at + 1] = [] if rng.random() < 0.3 else [str(rng.choice(VOCABULARY))]
    return out


def test_search_finds_what_all_windows_hold(monkeypatch):
    # Short stretches, so that passages lie across their borders.
    monkeypatch.setattr(decontamination, "STRETCH_WORDS", 64)
    rng = np.random.default_rng(7)
    items = [list(rng.choice(VOCABULARY, rng.integers(15, 200))) for _ in range(60)]
    index = ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    expected = 0
    for _ in range(40):
        chosen = rng.choice(len(items), 4, replace=False)
        words = []
        for item in chosen:
            words += [*rng.choice(VOCABULARY, rng.integers(0, 60)), *altered(rng, items[item])]
        text = " ".join(words)
        plain = plain_words(text)
        alike = set()
        for item in chosen:
            wanted, size = shingles(plain_words(" ".join(items[item]))), len(items[item])
            if any(similarity(shingles(plain[i:i + size]), wanted) >= 0.8 for i in range(max(1, len(plain) - size + 1))):
                alike.add(int(item))
        found = index.matches(text)
        assert {match[0] for match in found} == alike
        assert all(score >= 0.8 for *_, score, _ in found)
        expected += len(alike)
    assert expected > 80


def test_a_document_of_all_items_needs_bounded_memory():
    rng = np.random.default_rng(8)
    items = [" ".join(rng.choice(VOCABULARY, 30)) for _ in range(5_000)]
    index = ItemIndex(list(enumerate(items)))
    tracemalloc.start()
    found = index.matches(" ".join(items))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(item, first) for item, first, *_ in found] == [(i, 30 * i) for i in range(5_000)]
    assert peak < 300e6
