"""Documents cut to tokens and packed into training sequences with little padding.

The packing plan depends only on how many pieces there are of each length, at
most as many numbers as a sequence has tokens. For one sequence after the other,
a subset-sum over the lengths still available (a bitset of reachable sums) finds
the fullest combination; it is then taken as many times as the pieces allow.
Spark numbers the pieces of each length and places them by the plan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch
from reviewlens.llm.words import TextSlice, hash_ranges, text_slices

END_ID = 0
CACHED_SEGMENTS = 1_500_000
_SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F])
# Last bytes of white space beyond ASCII; after 0xC3 they end letters.
_MAYBE_SPACE = np.isin(np.arange(256), [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])
# How byte-level tokenizers split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def _tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray, dict[bytes, int]]:
    """The vocabulary of a byte-level ``tokenizer.json`` whose ids follow its merges, each id's length in bytes, and added tokens."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    added = {t["content"].encode(): t["id"] for t in described["added_tokens"]}
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["content"][:1].isspace() for t in described["added_tokens"]):
        raise ValueError("added tokens that depend on the text around them or begin with white space can't be used")
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token.encode() not in added}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes, added


def segment_starts(piece: TextSlice) -> np.ndarray:
    """Where a text can be cut without changing its tokens.

    A byte-level tokenizer joins a single space to the word after it and never
    joins anything across the end of a word, so every space between two words
    begins a segment. Texts begin segments too.
    """
    data = piece.data
    n = len(data)
    before = np.zeros(n, bool)
    if n > 1:
        odd = _MAYBE_SPACE[data]
        odd[1:] &= data[:-1] != 0xC3
        before[1:] = ~(_SPACES[data] | odd)[:-1]
        before[:-1] &= ~_SPACES[data[1:]]
        before[-1] = False
    starts = before & (data == 0x20)
    firsts = piece.offsets[:-1]
    starts[firsts[firsts < n]] = True
    return np.flatnonzero(starts)


class SegmentTokens:
    """Token ids of segments, each distinct one tokenized once while it is remembered."""

    def __init__(self, path: str):
        self.tokenizer, self.token_bytes, self.added = _tokenizer(path)
        # The longest of those that begin at a place counts.
        self.added_names = re.compile(b"|".join(re.escape(name) for name in sorted(self.added, key=len, reverse=True)) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.firsts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _tokenize(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the segments, and where each begins in them and how many it has."""
        raw = data.tobytes()
        # Segments from a space to the end of a word can be joined: no token crosses their borders.
        last = data[ends - 1]
        joins = (data[starts] == 0x20) & ~(_SPACES[last] | _MAYBE_SPACE[last]) & (ends - starts > 1)
        joins &= ~_SPACES[data[np.minimum(starts + 1, len(data) - 1)]]
        counts, found = np.zeros(len(starts), np.int64), []
        own = np.flatnonzero(joins)
        text = b"".join([raw[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())]).decode()
        joined = np.array(self.tokenizer.encode_ordinary(text), np.int32)
        borders = np.searchsorted(np.cumsum(self.token_bytes[joined]), np.cumsum(ends[own] - starts[own])) + 1
        counts[own] = np.diff(borders, prepend=0)
        for i in np.flatnonzero(~joins).tolist():
            segment = raw[starts[i] : ends[i]]
            found.append(np.array([self.added[segment]] if segment in self.added else self.tokenizer.encode_ordinary(segment.decode()), np.int32))
            counts[i] = len(found[-1])
        order = np.r_[own, np.flatnonzero(~joins)]
        flat = np.concatenate([joined, *found])
        firsts = np.empty(len(starts), np.int64)
        firsts[order] = np.cumsum(counts[order]) - counts[order]
        return flat, firsts, counts

    def _starts(self, piece: TextSlice) -> np.ndarray:
        """Where segments begin; each added token in a text is one of its own."""
        starts, raw = segment_starts(piece), piece.data.tobytes()
        if not self.added_names.search(raw):
            return starts
        begins = np.zeros(len(raw) + 1, bool)
        begins[starts] = True
        for first, end in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist()):
            for name in self.added_names.finditer(raw, first, end):
                begins[name.start() : name.end()] = False
                begins[[name.start(), name.end()]] = True
        return np.flatnonzero(begins[:-1])

    def encode(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice, and per text the range of its ids."""
        starts = self._starts(piece)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(piece.n_texts + 1, np.int64)
        ends = np.r_[starts[1:], len(piece.data)]
        distinct, firsts, each = np.unique(hash_ranges(piece.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > CACHED_SEGMENTS:
            self._forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        known = place < len(self.hashes)
        new[known] = self.hashes[place[known]] != distinct[known]
        if new.any():
            flat, at, counts = self._tokenize(piece.data, starts[firsts[new]], ends[firsts[new]])
            merged = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes = merged[order]
            self.firsts = np.concatenate([self.firsts, at + len(self.ids)])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.ids = np.concatenate([self.ids, flat])
            place = np.searchsorted(self.hashes, distinct)
        place = place[each]
        counts = self.counts[place]
        total = np.r_[0, np.cumsum(counts)]
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.firsts[place] - total[:-1], counts)]
        return ids, total[np.searchsorted(starts, piece.offsets)]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, ids): each document's tokens and an end id, cut to ``capacity``.

    ``ids`` holds unsigned little-endian 32-bit integers. Only documents longer
    than ``capacity`` are cut: full pieces at the end, the first one takes what is
    left over. A null or empty text is the end id alone; the name of an added token
    in a text, such as a special one, is that token. Repeated rows each have their pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = SegmentTokens(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ids, bounds = tokens.encode(part)
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                rows, pieces, starts, lengths, blobs = [], [], [], [], []
                for i, (first, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    cut = first + ((end - first - 1) % capacity + 1)
                    edges = [first, *range(cut, end + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                        rows.append(part.first + i)
                        pieces.append(k)
                        starts.append(a - first)
                        lengths.append(b - a)
                        blobs.append(ids[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(blobs, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def fullest_combination(available: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, long pieces first among equals."""
    reach, steps = 1, []
    for length in sorted((n for n, count in available.items() if count and n <= room), reverse=True):
        left, part = min(available[length], room // length), 1
        while left:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << (length * part)
            left, part = left - part, part * 2
        reach &= (2 << room) - 1
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths and how many sequences use each, the longest piece left always first."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = fullest_combination(left, capacity - longest)
        left[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        copies = min(left[n] // k for n, k in combination.items())
        plan.append((copies, combination))
        for n, k in combination.items():
            left[n] -= copies * k
            if not left[n]:
                del left[n]
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """The rows with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity``.

    Lengths are from 1 to ``capacity``; other rows fail. Columns of these names
    are replaced. An empty table gives an empty result.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(F.monotonically_increasing_id().alias("n"), F.col(length_col).cast("int").alias("size"), F.struct(*(F.col(f"`{c}`") for c in columns)).alias("piece"))
    rows = Scratch(pieces.sparkSession).store(rows, "pieces")
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    if any(size is None or not 1 <= size <= capacity for size in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    slots, sequences = [], 0
    taken = dict.fromkeys(counts, 0)
    for copies, combination in plan_sequences(counts, capacity):
        offset = 0
        for size, each in combination.items():
            slots.append((size, taken[size], each, sequences, offset))
            taken[size] += copies * each
            offset += size * each
        sequences += copies
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    scale = 1 + max(counts.values(), default=0)
    slot_keys = table[:, 0] * scale + table[:, 1]

    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = sizes.to_numpy(zero_copy_only=False).astype(np.int64), ranks.to_numpy(zero_copy_only=False)
        slot = table[np.searchsorted(slot_keys, size * scale + rank, "right") - 1]
        nth = rank - slot[:, 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 3] + nth // slot[:, 2]), pa.array(slot[:, 4] + nth % slot[:, 2] * size)], names=["sequence_id", "offset"])

    # Pieces of a length are numbered within groups of bounded size, which follow each other.
    groups = 16 + sum(counts.values()) // 1_000_000
    dealt = rows.select("n", "size", F.pmod(F.xxhash64("n"), F.lit(groups)).alias("group"))
    sizes = dealt.groupBy("size", "group").count()
    before = sizes.select("size", "group", (F.sum("count").over(Window.partitionBy("size").orderBy("group")) - F.col("count")).alias("before"))
    ranked = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("size", "group").orderBy("n")) - 1).join(before, ["size", "group"])
    placed = ranked.select("n", F.arrow_udf(place, "sequence_id long, offset long")("size", F.col("nth") + F.col("before")).alias("place"))
    return rows.join(placed, "n").select("piece.*", "place.sequence_id", "place.offset")
