"""64-bit hashes of the words and word runs of a text, in whole-array steps."""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 20
_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEPS = _rng.integers(1, 2**63 - 1, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _byte_table(separators: bytes) -> np.ndarray:
    """A value per byte: 0 for separators; A-Z share the values of a-z."""
    table = _BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


# Words as runs of anything but ASCII white space.
WORDS = _byte_table(b" \t\n\x0b\x0c\r")
# Words as runs of ASCII letters, digits and all non-ASCII characters, so that
# punctuation around a word does not matter.
BARE_WORDS = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None, table: np.ndarray = WORDS) -> np.ndarray:
    """One hash per word of the whole text, with A-Z equal to a-z.

    Long texts are worked through in pieces of about a megabyte, cut between words.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, at = [], 0
    while at < len(data):
        end = at + _CHUNK
        while end < len(data) and table[data[end]]:
            end += 1
        values = table[data[at:end]]
        inside = values != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(starts):
            power, inverse = _power_tables(len(values))
            sums = np.add.reduceat(values * power[: len(values)], starts)
            found.append(mix(sums * inverse[starts]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def run_hashes(words: np.ndarray, offsets) -> np.ndarray:
    """A hash at each position of the words at the given offsets from there."""
    n = len(words) - max(offsets)
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, np.uint64(len(offsets)), np.uint64)
    for k, offset in enumerate(offsets):
        total += words[offset : offset + n] * _STEPS[k]
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, range(min(width, len(words))))) if len(words) else words
