"""Words of Arrow text columns as 64-bit hashes, a whole batch at a time.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D); words
never cross a text. Hashes are polynomial over the bytes, so one running sum
over a batch gives the hash of every word in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the multiplier and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _MULTIPLIER, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse, np.uint64)])
    return _powers, _inverses


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the bytes' values; a range's sum times the second array at its start is its hash, unmixed."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return sums, inverses


@dataclass
class TextSlice:
    """Some consecutive texts: their bytes, and the offsets of each in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column in slices of whole texts, about ``max_bytes`` each; null is the empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte range, hash, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def find_words(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and per text the index of its first word (one more at the end)."""
    inside = ~_IS_SPACE[piece.data]
    n = len(inside)
    opens, closes = inside.copy(), inside.copy()
    if n:
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = piece.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, piece.offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hashes of byte ranges that follow each other without overlap."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # one round, but for a single text beyond the slice size
        base = starts[done]
        last = max(done + 1, int(np.searchsorted(ends, base + 2 * SLICE_BYTES, "right")))
        size = int(ends[last - 1] - base)
        powers, inverses = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * powers[:size], out=sums[1:])
        s, e = starts[done:last] - base, ends[done:last] - base
        hashes[done:last] = mix((sums[e] - sums[s]) * inverses[s])
        done = last
    return hashes


def hash_words(piece: TextSlice, lower: bool = True) -> Words:
    """Find and hash all words; ``lower`` treats A-Z as a-z."""
    starts, ends, bounds = find_words(piece)
    return Words(starts, ends, hash_ranges(piece.data, starts, ends, _LOWER_VALUES if lower else _BYTE_VALUES), bounds)
