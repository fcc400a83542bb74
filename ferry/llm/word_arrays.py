"""Words and word shingles of whole Arrow text columns as flat numpy arrays.

A word is a run of ASCII letters or digits and non-ASCII characters; the letters
A to Z count as a to z.  Everything is computed on the UTF-8 bytes of many texts at
once, so the cost is a few passes over the bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# What each byte adds to a word's hash; 0 for bytes between words.
_VALUE = np.array([b + 1 if b >= 128 else ord(chr(b).lower()) + 1 if chr(b).isalnum() else 0
                   for b in range(256)], _U)


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    known = _known_powers.get(int(base), np.zeros(0, _U))
    if len(known) < n:
        known = np.full(max(n, 1 << 20), base, _U)
        known[0] = 1
        known = _known_powers[int(base)] = np.multiply.accumulate(known)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def pieces(batch: pa.RecordBatch, text: str = "text", most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text, to bound memory."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)))
    at = 0
    while at < len(ends):
        done = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


@dataclass
class Words:
    """The words of n texts: ``bounds[i]`` to ``bounds[i + 1]`` are those of text i."""

    data: np.ndarray  # all bytes
    text_ends: np.ndarray  # n + 1 byte offsets
    starts: np.ndarray  # byte offset of each word
    lengths: np.ndarray  # bytes of each word
    bounds: np.ndarray  # n + 1 word numbers
    _sums: np.ndarray  # running sums of byte value * base ** offset

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        length = self.lengths if prefix is None else np.minimum(self.lengths, prefix)
        sums = self._sums[self.starts + length] - self._sums[self.starts]
        return mix(sums * _powers(_INVERSE, len(self.data) + 1)[self.starts])


def split_words(texts: pa.Array) -> Words:
    """Find the words of texts; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, content = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8)[ends[0] : ends[-1]] if content else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    value = _VALUE[data]
    inside = np.concatenate([[False], value > 0, [False]])
    begins = inside[1:] & ~inside[:-1]
    begins[ends] = inside[ends + 1]
    stops = inside[1:-1] & ~inside[2:]
    filled = ends[1:][ends[1:] > 0]
    stops[filled - 1] = inside[filled]
    starts = np.flatnonzero(begins[:-1])
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(value * _powers(_BASE, len(data)), dtype=_U)])
    return Words(data, ends, starts, np.flatnonzero(stops) + 1 - starts, np.searchsorted(starts, ends), sums)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's bounds.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    start = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    left = np.repeat(bounds[1:], made) - start
    out = np.zeros(len(start), _U)
    padded = np.concatenate([hashes, np.zeros(size, _U)])
    for k in range(size):
        out = out * _BASE + np.where(left > k, padded[start + k] | _U(1), _U(0))
    return mix(out), out_bounds


def sums_by_text(values: np.ndarray, bounds: Sequence[int]) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[np.asarray(bounds)[1:]] - total[np.asarray(bounds)[:-1]]
