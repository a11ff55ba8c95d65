"""Byte-level BPE: texts to token ids and back, by a table of merge ranks.

A split pattern cuts texts into pre-tokens. Most of them are tokens themselves: a
minimal perfect hash sends each distinct one to the only entry it can be, and one
comparison of the bytes tells whether it is. The others are merged pair by pair, the
least rank first and the leftmost of equals, with a heap of pairs over linked bytes.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.llm.words import hash_ranges, mix

# The split pattern of the vocabulary's rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are split in parts of about this many characters.
PART_CHARS = 1 << 19
BATCH_TOKENS = 1 << 18
# Merged pre-tokens that a worker remembers, at about 40 bytes each.
REMEMBERED = 1_000_000
_KEYS_PER_BUCKET = 4
_FIRST_BYTE = (1 << 40) - 1
_WORD_END = regex.compile(r"\S(?=\s)")


def _hashes(keys: pa.LargeBinaryArray) -> np.ndarray:
    """64-bit hashes of byte strings."""
    offsets = np.frombuffer(keys.buffers()[1], np.int64, len(keys) + 1, keys.offset * 8) if len(keys) else np.zeros(1, np.int64)
    data = np.frombuffer(keys.buffers()[2], np.uint8) if keys.buffers()[2] else np.zeros(0, np.uint8)
    return hash_ranges(data, offsets[:-1], offsets[1:])


def _scaled(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


@dataclass
class PerfectHash:
    """Sends n known keys to 0..n-1, each to its own number; other keys go anywhere in that range.

    Keys share buckets of a few. A bucket of several keys has a seed under which they all fall on free
    numbers, found for the fullest buckets first; a key alone in its bucket is given a number that is left.
    """

    seeds: np.ndarray
    size: int

    @staticmethod
    def build(hashes: np.ndarray) -> PerfectHash:
        """Over distinct hashes; equal ones raise an error."""
        n = len(hashes)
        if len(np.unique(hashes)) < n:
            raise ValueError("two keys have the same hash")
        built = PerfectHash(np.zeros(n // _KEYS_PER_BUCKET + 1, np.int64), n)
        buckets = _scaled(hashes, len(built.seeds))
        order = np.argsort(buckets, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if n else []
        free = np.ones(n, bool)
        for keys in sorted((m for m in members if len(m) > 1), key=len, reverse=True):
            first, tries = 1, 16
            while True:
                seeds = np.arange(first, first + tries)
                places = np.sort(built._places(hashes[keys], seeds[:, None]), axis=1)
                fits = np.flatnonzero(free[places].all(axis=1) & (np.diff(places, axis=1) > 0).all(axis=1))
                if len(fits):
                    break
                first, tries = first + tries, min(2 * tries, 4096)
            built.seeds[buckets[keys[0]]] = seeds[fits[0]]
            free[places[fits[0]]] = False
        single = np.array([m[0] for m in members if len(m) == 1], np.int64)
        built.seeds[buckets[single]] = -1 - np.flatnonzero(free)
        return built

    def _places(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return _scaled(mix(hashes + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), self.size)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self.seeds[_scaled(hashes, len(self.seeds))]
        return np.where(seeds < 0, -1 - seeds, self._places(hashes, seeds))


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token that isn't in the vocabulary itself."""
    n, rank = len(word), ranks.get
    # A part is known by its first byte; 'end' and 'before' link it to its neighbours.
    end, before = list(range(1, n + 1)), list(range(-1, n))
    joined = [rank(word[i : i + 2], -1) for i in range(n - 1)] + [-1]  # rank of each part with the next
    heap = [r << 40 | i for i, r in enumerate(joined) if r >= 0]
    heapify(heap)
    while heap:
        least = heappop(heap)
        i = least & _FIRST_BYTE
        if joined[i] != least >> 40:
            continue  # one of the two parts has been joined with another since
        middle = end[i]
        end[i] = after = end[middle]
        joined[i] = joined[middle] = -1
        if after < n:
            before[after] = i
            joined[i] = r = rank(word[i : end[after]], -1)
            if r >= 0:
                heappush(heap, r << 40 | i)
        if i:
            left = before[i]
            joined[left] = r = rank(word[left:after], -1)
            if r >= 0:
                heappush(heap, r << 40 | left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


class _Merged:
    """Ids of pre-tokens that have been merged, by their hash."""

    def __init__(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.firsts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, merge: Callable[[np.ndarray], list[list[int]]]) -> None:
        """Let ``merge`` find the ids of those that are not known, given their positions in ``hashes``."""
        if len(self.hashes) > REMEMBERED:
            self.__init__()
        # A search in the sorted hashes costs by what is looked up; np.isin would go through all that is remembered.
        new = np.flatnonzero(np.searchsorted(self.hashes, hashes) == np.searchsorted(self.hashes, hashes, "right"))
        if not len(new):
            return
        lists = merge(new)
        counts = np.array([len(ids) for ids in lists], np.int64)
        order = np.argsort(hashes[new])
        at = np.searchsorted(self.hashes, hashes[new][order])
        self.hashes = np.insert(self.hashes, at, hashes[new][order])
        self.firsts = np.insert(self.firsts, at, (len(self.ids) + np.cumsum(counts) - counts)[order])
        self.counts = np.insert(self.counts, at, counts[order])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.int32)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of known pre-tokens begin in ``ids``, and how many each has."""
        at = np.searchsorted(self.hashes, hashes)
        return self.firsts[at], self.counts[at]


@lru_cache(1)
def _merged_before(vocabulary: bytes) -> _Merged:
    """What this process has merged with a vocabulary; workers keep it from task to task."""
    return _Merged()


class BytePairs:
    """A vocabulary: token bytes by id. Every single byte must be a token."""

    def __init__(self, tokens: dict[bytes, int], split: str = SPLIT):
        if missing := [b for b in range(256) if bytes([b]) not in tokens]:
            raise ValueError(f"{len(missing)} single bytes are no tokens, the first is {missing[0]}")
        by_id = dict(sorted((i, t) for t, i in tokens.items()))
        self.split = split
        self.ids = np.fromiter(by_id, np.int32, len(by_id))
        self.tokens = pa.array(by_id.values(), pa.large_binary())
        hashes = _hashes(self.tokens)
        self.perfect = PerfectHash.build(hashes)
        self.entry_at = np.argsort(self.perfect(hashes))
        self._ready()

    def _ready(self) -> None:
        self._pattern = regex.compile(self.split)
        self._ranks = dict(zip(self.tokens.to_pylist(), self.ids.tolist()))
        self._digest = blake2b(repr(sorted(self._ranks.items())).encode()).digest()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._ready()

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts that begin at white space after a word, where no pre-token crosses."""
        first = 0
        while len(text) - first > PART_CHARS:
            border = _WORD_END.search(text, first + PART_CHARS)
            if border is None:
                break
            yield text[first : border.end()]
            first = border.end()
        yield text[first:]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens, one after the other, and how many each has."""
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary())
        hashes = _hashes(distinct)
        firsts, counts = self.entry_at[self.perfect(hashes)], np.ones(len(distinct), np.int64)
        others = np.flatnonzero(~pc.equal(self.tokens.take(pa.array(firsts)), distinct).to_numpy(zero_copy_only=False))
        merged = _merged_before(self._digest)
        merged.add(hashes[others], lambda new: [merge_pairs(word, self._ranks) for word in distinct.take(pa.array(others[new])).to_pylist()])
        firsts[others], counts[others] = merged.find(hashes[others])
        firsts[others] += len(self.ids)
        at = coded.indices.to_numpy()
        n = counts[at]
        places = np.repeat(firsts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.concatenate([self.ids, merged.ids])[places], n

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; null counts as empty."""
        sizes, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
        words, owners = [], []

        def flush() -> None:
            if words:
                ids, n = self._encode_words(words)
                found.append(ids)
                texts_of, starts = np.array([o for o, _ in owners]), np.array([s for _, s in owners])
                np.add.at(sizes, texts_of, np.add.reduceat(n, starts))
                words.clear(), owners.clear()

        for i, text in enumerate(texts):
            for part in self._parts(text.as_py() or ""):
                if part:
                    owners.append((i, len(words)))
                    words.extend(self._pattern.findall(part))
                if len(words) >= BATCH_TOKENS:
                    flush()
        flush()
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate(found)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; a null list counts as empty, an unknown or null id is an error."""
        flat = ids.flatten()
        wanted = flat.to_numpy(zero_copy_only=False)
        entries = np.minimum(np.searchsorted(self.ids, wanted), len(self.ids) - 1)
        if flat.null_count or (self.ids[entries] != wanted).any():
            raise ValueError("ids that are not in the vocabulary")
        tokens = self.tokens.take(pa.array(entries))
        borders = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
        ends = np.r_[0, np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False))]
        data = b"".join(tokens.to_pylist()) if tokens.offset else tokens.buffers()[2]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[borders].astype(np.int64).tobytes()), data or pa.py_buffer(b"")])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as file:
        return {b64decode(token): int(i) for token, i in map(bytes.split, file)}


def encode_text(text: Column | str, vocabulary: BytePairs) -> Column:
    """Column: token ids of a text, an empty list for null. Names of special tokens are ordinary text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts)

    return encode(text)


def decode_ids(ids: Column | str, vocabulary: BytePairs) -> Column:
    """Column: the UTF-8 bytes that token ids stand for, empty for null; unknown ids are an error."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return vocabulary.decode(lists).cast(pa.binary())

    # An expression between the two keeps Spark from encoding once more inside the decoder's pass.
    return decode(F.coalesce(ids, F.array().cast("array<int>")))
