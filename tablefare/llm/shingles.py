"""Hashes of words and word runs, computed for whole texts at once with numpy."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

#: Characters hashed at once; texts are cut between words.
CHUNK = 1_000_000
_RNG = np.random.default_rng(20240229)
#: A number for every character.
_VALUES = _RNG.integers(0, 2**63, sys.maxunicode + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Blocks of scripts written without spaces, by first and last character: Thai and Lao, Burmese,
#: Khmer, Tai, Balinese, kana and Chinese characters, Yi, Javanese, Tangut and rarer Chinese characters.
_UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF),
    (0x1B00, 0x1B7F), (0x3000, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF),
    (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF),
    (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF),
]
#: Letters, marks and digits are part of a word, or a word each in those scripts; others part words.
_PART, _WHOLE = 1, 2
_KIND = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(sys.maxunicode + 1)], np.uint8)
for _first, _last in _UNSPACED:
    _KIND[_first : _last + 1] *= _WHOLE
_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP: np.ndarray = _powers(_BASE, 4096)
_DOWN: np.ndarray = _powers(pow(_BASE, -1, 2**64), 4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; equal ones stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of ``text`` in order, blind to case and punctuation.

    In scripts written without spaces each character counts as a word.
    """
    text, found, at = text.lower(), [], 0
    while at < len(text):
        end = min(len(text), at + CHUNK)
        while end < len(text) and _KIND[ord(text[end])] == _PART:
            end += 1
        found.append(_hashes(np.frombuffer(text[at:end].encode("utf-32-le", "replace"), "<u4")))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _hashes(x: np.ndarray) -> np.ndarray:
    global _UP, _DOWN
    if len(x) > len(_UP):
        _UP = _powers(_BASE, 2 * len(x))
        _DOWN = _powers(pow(_BASE, -1, 2**64), 2 * len(x))
    kind = _KIND[x]
    part = kind == _PART
    joined = part[1:] & part[:-1]
    start = np.flatnonzero((kind > 0) & ~np.r_[False, joined])
    end = np.flatnonzero((kind > 0) & ~np.r_[joined, False]) + 1
    total = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(_VALUES[x] * _UP[: len(x)], out=total[1:])
    return mix((total[end] - total[start]) * _DOWN[start])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words; one for the whole text if it is shorter."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = mix(total) + words[i : len(words) - n + 1 + i]
    return mix(total)


def counted(runs: np.ndarray) -> np.ndarray:
    """Sorted numbers, one per run, that tell a run's first, second, ... occurrence apart.

    Two texts share as many of them as their runs have in common with counts, so
    plain set similarity of these numbers is weighted similarity of the runs.
    """
    runs = np.sort(runs)
    new = np.r_[True, runs[1:] != runs[:-1]] if len(runs) else np.empty(0, bool)
    first = np.flatnonzero(new)
    nth = np.arange(len(runs)) - np.repeat(first, np.diff(np.r_[first, len(runs)]))
    return np.sort(mix(runs + nth.astype(np.uint64) * np.uint64(_BASE)))
