"""Removal of byte strings that stand in an earlier document too.

Strings of 50 bytes are compared through sorted suffixes. Spark first finds the
places worth sorting. Each string has an anchor, the least 24-byte gram in it by
hash, so equal strings have equal anchors. Tasks exchange anchors as sorted arrays
of 4 bytes each, and only those of several documents go on, each as the passage of
the strings that it anchors. Passages are dealt by anchor into groups of
bounded size, whose suffixes are sorted by induction: the order of the few that
begin a rise gives that of all others through queues of runs, one for each first
byte, which move to disk when they grow and are read back in blocks. As only 50 bytes
matter, the first suffixes are sorted to that depth and no recursion is needed.
Neighbours in the order that share 50 bytes are copies of one string. An anchor that
is too common for one group has its strings dealt over all tasks by their 50 bytes.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch
from reviewlens.llm.words import byte_sums, mix, text_slices

LENGTH = 50
_WORD = 8
_GRAM = 3 * _WORD
_SPAN = LENGTH - _GRAM + 1
# Between passages; no UTF-8 text has this byte.
_BORDER = 0xFF
# Strings are anchored in blocks of this many places, so a place in a block has 21 bits at most.
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
# Documents whose anchors are exchanged together; a document of LONG_TEXT bytes is alone.
SLICE_ROWS = 128
LONG_TEXT = 1 << 20
BUCKET_BYTES = 64 << 20
GROUP_ROWS = 100_000
# Anchors of more distinct passages than this are split by string.
COMMON_ROWS = 20_000


def _words_of_8(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(_WORD, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for k in range(_WORD):
        words = words << np.uint64(8) | padded[k : k + len(data)]
    return words


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose strings of 50 bytes share an anchor: first and last place, and the anchor's hash.

    ``offsets`` bound the texts in ``data``; every string within one text is in one run.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    crossing = np.zeros(len(data), bool)
    crossing[np.maximum(offsets[1:, None] - np.arange(1, LENGTH), 0).ravel()] = True
    # Place 0 is marked by any text that ends before a whole string.
    crossing[:1] = np.any((offsets[1:] > 0) & (offsets[1:] < LENGTH))
    found = []
    for base in range(0, len(data) - LENGTH + 1, _BLOCK):
        sums, inverses = byte_sums(data[base : base + _BLOCK + LENGTH - 1])
        grams = mix((sums[_GRAM:] - sums[:-_GRAM]) * inverses[: len(sums) - _GRAM])
        # Of equal grams in a string the first is its anchor.
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        done = 1
        while done < _SPAN:
            step = min(done, _SPAN - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        whole = ~crossing[base : base + len(least)]
        change = np.r_[True, least[1:] != least[:-1]]
        starts = np.flatnonzero(whole & (change | np.r_[True, ~whole[:-1]]))
        lasts = np.flatnonzero(whole & np.r_[change[1:] | ~whole[1:], True])
        found.append((starts + base, lasts + base, grams[(least[starts] & _PLACE).astype(np.int64)]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _bucket_keys(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the upper half, what tells grams of a bucket apart in the lower."""
    bucket = (grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return bucket << np.uint64(32) | grams & np.uint64(0xFFFFFFFF)


def _binaries(chunks: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings of these sizes that follow each other in ``chunks``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(chunks))])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class RunQueue:
    """Suffixes that share a first byte, in the order they came; long queues wait on disk."""

    LIMIT = 1 << 20

    def __init__(self):
        self.runs: list[np.ndarray] = []
        self.held = 0
        self.file = None

    def push(self, run: np.ndarray) -> None:
        self.runs.append(run)
        self.held += len(run)
        if self.held > self.LIMIT:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for r in self.runs:
                self.file.write(r.tobytes())
            self.runs, self.held = [], 0

    def blocks(self) -> Iterator[np.ndarray]:
        """Empty the queue in blocks of bounded size, with what is pushed meanwhile."""
        read = 0
        while self.file or self.runs:
            if self.file:
                self.file.seek(read)
                if block := self.file.read(8 * self.LIMIT):
                    read += len(block)
                    yield np.frombuffer(block, np.int64)
                else:
                    self.file.close()
                    self.file, read = None, 0
            else:
                runs, self.runs, self.held = self.runs, [], 0
                yield np.concatenate(runs)


def _push_before(text: np.ndarray, suffixes: np.ndarray, queues: list[RunQueue], wanted) -> None:
    """Queue the suffixes one byte longer, by their first byte, if ``wanted`` says so of it."""
    longer = suffixes[suffixes > 0] - 1
    longer = longer[wanted(text[longer])]
    first = text[longer]
    order = np.argsort(first, kind="stable")
    used, starts = np.unique(first[order], return_index=True)
    for byte, run in zip(used.tolist(), np.split(longer[order], starts[1:])):
        queues[byte].push(run)


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text``, in order by their first 50 bytes at least."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    # A suffix rises if its first other byte is larger than its first one; the end is the least of all.
    change = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    next_change = change[np.searchsorted(change, np.arange(n))]
    rises = np.r_[text, 0][next_change + 1] > text
    rises[next_change == n - 1] = False
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    words = np.concatenate([_words_of_8(text), np.zeros(LENGTH + _WORD, np.uint64)])
    seeds = seeds[np.lexsort([words[seeds + k] for k in range(LENGTH - LENGTH % _WORD, -1, -_WORD)])]
    seeds_by = np.split(seeds, np.searchsorted(text[seeds], np.arange(1, 256)))

    falling, queues = [], [RunQueue() for _ in range(256)]
    queues[text[-1]].push(np.array([n - 1]))
    for byte in range(256):
        parts = []
        for block in queues[byte].blocks():
            parts.append(block)
            _push_before(text, block, queues, lambda first: first >= byte)
        falling.append(np.concatenate([np.zeros(0, np.int64), *parts]))
        _push_before(text, seeds_by[byte], queues, lambda first: first > byte)

    rising: list[np.ndarray] = [np.zeros(0, np.int64)] * 256
    for byte in range(255, -1, -1):
        parts = []
        for block in queues[byte].blocks():
            parts.append(block)
            _push_before(text, block, queues, lambda first: first <= byte)
        rising[byte] = np.concatenate([np.zeros(0, np.int64), *parts])[::-1]
        _push_before(text, falling[byte][::-1], queues, lambda first: first < byte)
    return np.concatenate([x for pair in zip(falling, rising) for x in pair])


def first_owners(passages: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of 50 bytes in the passages, as runs with the same least owner of a passage that has the string.

    Each run has its passage, its first and last place in it, and that owner.
    """
    sizes = np.array([len(p) for p in passages.to_pylist()], np.int64)
    text = np.frombuffer(b"".join(p + bytes([_BORDER]) for p in passages.to_pylist()), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    passage = np.repeat(np.arange(len(sizes)), sizes + 1)
    whole = np.arange(len(text)) + LENGTH <= (starts + sizes)[passage]
    order = sorted_suffixes(text)
    order = order[whole[order]]
    words = _words_of_8(text)
    same = np.ones(max(0, len(order) - 1), bool)
    for k in (*range(0, LENGTH - _WORD, _WORD), LENGTH - _WORD):
        same &= words[order[1:] + k] == words[order[:-1] + k]
    firsts = np.flatnonzero(np.r_[True, ~same][: len(order)])
    least = np.zeros(len(text), np.int64)
    if len(order):
        least[order] = np.repeat(np.minimum.reduceat(owners[passage[order]], firsts), np.diff(np.r_[firsts, len(order)]))
    places = np.flatnonzero(whole)
    in_passage, least = passage[places], least[places]
    new = np.r_[True, (in_passage[1:] != in_passage[:-1]) | (least[1:] != least[:-1])][: len(places)]
    begins = np.flatnonzero(new)
    ends = np.r_[begins[1:], len(places)][: len(begins)] - 1
    in_passage = in_passage[begins]
    return in_passage, places[begins] - starts[in_passage], places[ends] - starts[in_passage], least[begins]


def _shared_passages(docs: DataFrame, scratch: Scratch, buckets: int) -> DataFrame:
    """Passages whose anchor stands in several of ``docs`` (slice, doc, text_hash, text): doc, text_hash, start, gram, passage."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = batch.column("slice").to_numpy()
            edges = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1], True][: len(slices) + 1]) if len(slices) else []
            for s, e in zip(edges[:-1], edges[1:]):
                for piece in text_slices(batch.column("text").slice(s, e - s)):
                    starts, _, grams = passages(piece.data, piece.offsets)
                    keys, text = _bucket_keys(grams, buckets), np.searchsorted(piece.offsets, starts, "right")
                    order = np.lexsort((text, keys))
                    keys, text = keys[order], text[order]
                    # A document names an anchor once, so one that is named again is in another document too.
                    keys = keys[np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)]]
                    used, sizes = np.unique(keys >> np.uint64(32), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(np.full(len(used), slices[s])), _binaries(keys.astype(np.uint32), 4 * sizes)], names=["bucket", "slice", "keys"])

    def keep_shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()]
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        again = keys[order[1:]] == keys[order[:-1]]
        shared = np.zeros(len(keys), bool)
        shared[order] = np.r_[False, again] | np.r_[again, False]
        sizes = np.add.reduceat(shared, np.cumsum([0, *map(len, lists[:-1])]), dtype=np.int64)
        kept = pa.table([table.column("bucket"), table.column("slice"), _binaries(keys[shared], 4 * sizes)], names=["bucket", "slice", "keys"])
        return kept.filter(pa.array(sizes > 0))

    def cut(texts: pa.Table, shared: pa.Table) -> pa.Table:
        out = []
        lists = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, k in zip(shared.column("bucket").to_pylist(), shared.column("keys").to_pylist())]
        for batch in texts.to_batches() if lists else []:
            for piece in text_slices(batch.column("text")):
                starts, lasts, grams = passages(piece.data, piece.offsets)
                kept = np.isin(_bucket_keys(grams, buckets), np.concatenate(lists))
                starts, sizes, grams = starts[kept], (lasts - starts)[kept] + LENGTH, grams[kept]
                text = np.searchsorted(piece.offsets, starts, "right") - 1
                rows = pa.array(text + piece.first)
                out.append(pa.RecordBatch.from_arrays([batch.column("doc").take(rows), batch.column("text_hash").take(rows), pa.array((starts - piece.offsets[text]).astype(np.int32)), pa.array(grams.view(np.int64)), _binaries(piece.data[_ranges(starts, sizes)], sizes)], names=["doc", "text_hash", "start", "gram", "passage"]))
        return pa.Table.from_batches(out, pa.schema([("doc", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("gram", pa.int64()), ("passage", pa.binary())]))

    keys = "bucket long, slice long, keys binary"
    shared = scratch.store(docs.select("slice", "text").mapInArrow(list_anchors, keys).groupBy("bucket").applyInArrow(keep_shared, keys), "shared-anchors")
    return docs.groupBy("slice").cogroup(shared.groupBy("slice")).applyInArrow(cut, "doc long, text_hash long, start int, gram long, passage binary")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, text_hash, spans): for ids and hashes of texts the byte ranges that an earlier document has.

    Spans are sorted and don't touch. Ids are integers; a document is earlier if
    its id is smaller, so rows of one id don't affect each other, and rows without
    an id neither lose nor cause anything.
    """

    def owners(table: pa.Table) -> pa.Table:
        """Strings of each passage (gram, passage, doc, last) that a passage of a smaller document than ``last`` has."""
        table = table.combine_chunks()
        doc, last = table.column("doc").to_numpy(), table.column("last").to_numpy()
        _, gram, uses = np.unique(table.column("gram").to_numpy(), return_inverse=True, return_counts=True)
        # The only passage of an anchor has nothing to be compared with.
        alone, others = np.flatnonzero(uses[gram] == 1), np.flatnonzero(uses[gram] > 1)
        size = pc.binary_length(table.column("passage")).to_numpy()
        rows, begins, ends, first = first_owners(table.column("passage").take(pa.array(others)).combine_chunks(), doc[others])
        rows, begins, ends, first = np.r_[alone, others[rows]], np.r_[np.zeros(len(alone), np.int64), begins], np.r_[size[alone] - LENGTH, ends], np.r_[doc[alone], first]
        used = first < last[rows]
        keys = table.select(["a", "b"]).take(pa.array(rows[used]))
        return pa.table([*keys.columns, pa.array(begins[used].astype(np.int32)), pa.array(ends[used].astype(np.int32)), pa.array(first[used])], names=["a", "b", "from", "to", "first"])

    scratch = Scratch(docs.sparkSession, drop_shuffles=True)
    texts = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= LENGTH)).select(F.monotonically_increasing_id().alias("n"), F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    texts = scratch.store(texts.withColumn("slice", F.when(F.octet_length("text") < LONG_TEXT, F.floor(F.col("n") / SLICE_ROWS)).otherwise(-1 - F.col("n"))).drop("n"), "texts")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # Digests don't compress, so they are taken anew wherever passages are read instead of being stored with them.
    digests = [F.xxhash64("gram", "passage").alias("a"), F.xxhash64("passage", "gram").alias("b")]
    found = scratch.store(_shared_passages(texts, scratch, 1 + size // BUCKET_BYTES), "passages")
    scratch.keep_only(found)

    distinct = scratch.store(found.groupBy("gram", "passage").agg(F.min("doc").alias("doc"), F.max("doc").alias("last")), "distinct-passages")
    groups = F.lit(1 + distinct.count() // GROUP_ROWS)
    common = scratch.store(distinct.groupBy("gram").count().where(F.col("count") > COMMON_ROWS).select("gram"), "common-anchors")
    owned = distinct.join(common, "gram", "left_anti").select("*", *digests).groupBy(F.pmod("gram", groups)).applyInArrow(owners, "a long, b long, from int, to int, first long")
    strings = distinct.join(common, "gram", "left_semi").withColumn("from", F.explode(F.sequence(F.lit(0), F.octet_length("passage") - LENGTH)))
    strings = strings.select(*digests, "doc", "last", "from", F.substring("passage", F.col("from") + 1, F.lit(LENGTH)).alias("string"))
    # Most strings at the edge of a common one stand in one passage only and need no partner.
    shared = scratch.store(strings.groupBy("string").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1").select("string", "least"), "shared-strings")
    split = strings.join(shared, "string", "left").withColumn("first", F.coalesce("least", "doc")).where("first < last")
    owned = scratch.store(owned.union(split.select("a", "b", "from", F.col("from").alias("to"), "first")), "owners")
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + LENGTH).alias("end"))
    # Repeated rows have the same spans, which become one.
    spans = found.select("doc", "text_hash", "start", *digests).join(owned, ["a", "b"]).where("first < doc").groupBy("doc", "text_hash").agg(F.collect_list(span).alias("spans"))

    def merge(column: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(column).to_numpy()
        spans = column.flatten()
        row = np.repeat(np.arange(len(sizes)), sizes) << 32
        starts, ends = row + spans.field("start").to_numpy(), row + spans.field("end").to_numpy()
        order = np.argsort(starts, kind="stable")
        starts, reach = starts[order], np.maximum.accumulate(ends[order])
        first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]][: len(starts)])
        begin, end = starts[first], reach[np.r_[first[1:], len(starts)][: len(first)] - 1]
        merged = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (begin, end)], fields=list(column.type.value_type))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(begin >> 32, np.arange(len(sizes) + 1)).astype(np.int32)), merged, type=column.type)

    result = scratch.store(spans.select("doc", "text_hash", F.arrow_udf(merge, "array<struct<start:int,end:int>>")("spans").alias("spans")), "spans")
    scratch.keep_only(result)
    return result


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, spans (null: none) and kept, the bytes outside them.

    What is left of a text may not be valid UTF-8, as strings are compared by byte.
    A null text is empty; repeated rows are judged each.
    """
    spans = repeated_spans(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.join(spans, ["doc", "text_hash"], "left")

    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            data, at, parts = text.encode(), 0, []
            for s in own or ():
                parts.append(data[at : s["start"]])
                at = s["end"]
            out.append(b"".join([*parts, data[at:]]))
        return pa.array(out, pa.binary())

    return rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "spans", F.arrow_udf(keep, "binary")("text", "spans").alias("kept"))
