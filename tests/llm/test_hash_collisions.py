"""Texts that plain polynomial hashes modulo 2**64 confuse stay apart.

A Thue-Morse string and the same string with its letters swapped are such a pair.
"""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import substrings
from ledgerline.llm.hashing import SpanHashes


def swapped_pair(a="a", b="b", doublings=11):
    text, other = a, b
    for _ in range(doublings):
        text, other = text + other, other + text
    return text, other


@pytest.mark.parametrize("letters", [("a", "b"), ("long block one ", "other block two")])
def test_hashes_differ(letters):
    text, other = swapped_pair(*letters)
    data = np.frombuffer((text + other).encode(), np.uint8)
    hashes = SpanHashes(data).of(np.array([0, len(text)]), np.array([len(text), len(data)]))
    assert hashes[0] != hashes[1]


def test_repeats_are_right_when_all_hashes_collide(monkeypatch):
    runs = [(0, 1, 0, b"abcdefgh"), (0, 2, 5, b"xbcdefgy"), (1, 3, 0, b"bcdef"), (0, 4, 0, b"bcdefg")]

    def found():
        batch = substrings.repeated_strings(list(runs), 5)
        return sorted(zip(*(batch[name].to_pylist() for name in ("id", "place", "bytes"))))

    want = found()
    assert want == [(2, 6, 6), (4, 0, 6)]
    monkeypatch.setattr(SpanHashes, "of", lambda self, starts, ends: np.zeros(len(starts), np.uint64))
    assert found() == want
