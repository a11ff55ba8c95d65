"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles. One hash per shingle is
dealt into bins by its high bits; the least hash of each bin is the signature,
and a bin that stayed empty borrows from the first filled bin in an order of its
own (optimal densification). Bands of bins are bucket keys. In a bucket,
candidates form stars around a few hubs instead of all pairs, and every candidate
is confirmed on the full sets. A large bucket can hold texts that are all close to
one template but not to each other; no star settles those. Members of buckets that
still fall into several classes are therefore compared by their rarest shingles,
which sets this similar must share, so that no link between two classes is missed
and few other pairs are tested. Classes are the connected components of the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch
from reviewlens.llm.words import hash_words, mix, text_slices

BANDS = 32
BAND_BINS = 5
_BINS = BANDS * BAND_BINS
STAR_HUBS = (1, 2)
# Shingles share this many counters of how common they are.
COUNTERS = 1 << 20
_FOLD = np.uint64(0xD6E8FEB86659FD93)
# For each empty bin, the order in which it asks the others.
_ASKING_ORDER = np.argsort(np.random.default_rng(7).random((_BINS, _BINS)), axis=1).argsort(axis=1).astype(np.int16)
_BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles of ``size`` words.

    A text of fewer words is one shingle; without words the set is empty.
    """
    for piece in text_slices(texts):
        words = hash_words(piece)
        h, n = words.hashes, len(words.hashes)
        folded = h.copy()
        for k in range(1, size):
            rest = max(n - k, 0)
            folded[:rest] = folded[:rest] * _FOLD + h[k:]
        folded = mix(folded)
        for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            count = end - first
            if count >= size:
                yield np.unique(folded[first : end - size + 1])
            elif count:
                whole = np.uint64(count)
                for x in h[first:end]:
                    whole = np.uint64((int(whole) * int(_FOLD) + int(x)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One bucket key per band for a sorted, non-empty set of shingle hashes."""
    bins = (hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)
    firsts = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    filled = bins[firsts].astype(np.int64)
    signature = np.zeros(_BINS, np.uint64)
    signature[filled] = hashes[firsts]
    if len(filled) < _BINS:
        empty = np.setdiff1d(np.arange(_BINS), filled, assume_unique=True)
        lender = filled[_ASKING_ORDER[np.ix_(empty, filled)].argmin(axis=1)]
        signature[empty] = signature[lender]
    rows = signature.reshape(BANDS, BAND_BINS)
    key = _BAND_SEEDS.copy()
    for k in range(BAND_BINS):
        key = mix(key + rows[:, k] * _FOLD)
    return key


def _sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Per row: id, row hash, set size, set digest (null: empty set) and band keys."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for s in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                keys.append(band_keys(s).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "row", "n_shingles", "digest", "bands"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, row long, n_shingles long, digest binary, bands array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) of nodes, those whose full sets are similar enough: column ``linked``."""
    both = (
        pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs = batch.column("a").to_numpy(zero_copy_only=False)
            fresh = np.r_[True, hubs[1:] != hubs[:-1]][: len(hubs)]  # a hub's rows come in runs
            hub_sets = shingle_sets(batch.column("text_a").filter(pa.array(fresh)), shingle)
            linked, hub = [], None
            for is_new, other in zip(fresh.tolist(), shingle_sets(batch.column("text_b"), shingle)):
                hub = next(hub_sets) if is_new else hub
                merged = np.concatenate([hub, other])
                merged.sort()
                shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                linked.append(100 * shared >= percent * (len(merged) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    return both.mapInArrow(run, "a long, b long, linked boolean")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), b < a; the root is the least node reachable.

    Alternates large-star and small-star steps, so a chain shortens
    exponentially; each round is written to shared storage.
    """
    scratch, before = Scratch(links.sparkSession), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()
        links = scratch.store(small, "components")
        scratch.keep_only(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def _links(tested: DataFrame) -> DataFrame:
    return tested.where("linked").select(F.col("b").alias("a"), F.col("a").alias("b"))


def _split_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, node, root) of the buckets whose members fall into several classes."""
    rooted = members.join(classes, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    several = rooted.groupBy("key").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s").select("key")
    return rooted.join(several, "key")


def _pairs_by_rare_shingles(rooted: DataFrame, scratch: Scratch, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes (node, root, text) of different roots, with all that are similar enough.

    With shingles in one order for all sets, rarest first, similar sets have their
    first common shingle so early in both that the rest can still hold the overlap
    they need.
    """
    slots = lambda hashes: (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column("text"), shingle):
                counts[slots(s)] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    # At most COUNTERS rows, whatever the input.
    counted = rooted.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    commonness = np.zeros(COUNTERS, np.int64)
    commonness[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    rank = np.empty(COUNTERS, np.int32)
    rank[np.argsort(commonness, kind="stable")] = np.arange(COUNTERS, dtype=np.int32)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, sizes = [], []
            for s in shingle_sets(batch.column("text"), shingle):
                firsts.append(s[np.argsort(rank[slots(s)], kind="stable")][: (100 - percent) * len(s) // 100 + 1])
                sizes.append(len(s))
            n = np.array([len(f) for f in firsts], np.int64)
            of = pa.array(np.repeat(np.arange(len(n)), n))
            places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *firsts]).view(np.int64)), batch.column("node").take(of), batch.column("root").take(of), pa.array(sizes, pa.int64()).take(of), pa.array(places)],
                names=["shingle", "node", "root", "size", "place"],
            )

    rows = scratch.store(rooted.select("node", "root", "text").mapInArrow(rarest, "shingle long, node long, root long, size long, place long"), "rare-shingles")
    # Of two rows with different roots, one at least is outside the largest class at the shingle.
    largest = rows.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("roots")).where("roots > 1").drop("roots")
    rows = scratch.store(rows.join(largest, "shingle"), "shared-shingles")
    x, y = rows.where("root != largest").alias("x"), rows.alias("y")
    first_in_both = (100 + percent) * F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place")) >= percent * F.expr("x.size + y.size")
    met = F.expr("x.shingle = y.shingle and x.root != y.root and (y.root = y.largest or x.node < y.node)")
    return x.join(y, met & first_in_both).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: id, row (hash of id and text), n_shingles, component_id, kept_row.

    Documents are linked where 100 * |intersection| >= ``percent`` * |union| of
    their sets of ``shingle``-word shingles. ``component_id`` is the least id in
    the class (a null id counts only where a class has no other). ``kept_row`` is
    true for the row, or the identical rows, that represents the class. Texts that
    are null or without words have an empty set and are classes of their own;
    repeated rows are copies like others; an empty table gives an empty result.
    Other columns of the input are not read.
    """
    scratch = Scratch(docs.sparkSession)
    sketches = scratch.store(_sketches(docs, id_col, text_col, shingle), "sketches")
    # Identical sets are one node, so copies cost no further pairs.
    nodes = scratch.store(
        sketches.where("digest is not null").groupBy("digest").agg(F.min("row").alias("row"), F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    buckets = nodes.select("node", F.explode("bands").alias("key"))
    hubs = scratch.store(buckets.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"), "hubs")
    shared = scratch.store(buckets.join(hubs, "key"), "buckets")

    wanted = nodes.select("node", "row").join(shared.select("node").distinct(), "node")
    texts = scratch.store(
        docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text")).join(wanted, "row").groupBy("row", "node").agg(F.first("text").alias("text")).select("node", "text"),
        "texts",
    )
    first = shared.groupBy("node").agg(F.min("hub").alias("a")).where("a != node").select("a", F.col("node").alias("b"))
    tested = scratch.store(_confirm(first, texts, shingle, percent), "links")
    classes = connected_components(_links(tested))
    members = shared.select("key", "node")
    for n_hubs in STAR_HUBS:
        split = scratch.store(_split_buckets(members, classes), "split")
        ranked = Window.partitionBy("key").orderBy("node")
        hubs = scratch.store(split.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n_hubs).select("key", F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hubs")
        pairs = split.join(hubs, "key").where("root != hub_root").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
        tested = tested.union(scratch.store(_confirm(pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti"), texts, shingle, percent), "links"))
        classes = connected_components(_links(tested))
        # Hubs have met every other class of their bucket.
        members = split.join(hubs.select("key", F.col("hub").alias("node")), ["key", "node"], "left_anti").select("key", "node")

    unsettled = _split_buckets(members, classes).select("node", "root").distinct()
    pairs = _pairs_by_rare_shingles(scratch.store(texts.join(unsettled, "node"), "unsettled"), scratch, shingle, percent)
    tested = tested.union(scratch.store(_confirm(pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti"), texts, shingle, percent), "links"))
    classes = connected_components(_links(tested))

    placed = scratch.store(nodes.select("digest", "node").join(classes, "node", "left").select("digest", F.coalesce("root", "node").alias("root")), "classes")
    rows = scratch.store(sketches.select("id", "row", "n_shingles", "digest").join(placed, "digest", "left"), "placed")
    order = F.struct(F.col("id").isNull().alias("no_id"), F.col("id").alias("id"), F.col("row").alias("row"))
    chosen = scratch.store(rows.where("root is not null").groupBy("root").agg(F.min(order).alias("first")), "chosen")
    scratch.keep_only(rows, chosen)
    return rows.join(chosen, "root", "left").select(
        "id",
        "row",
        "n_shingles",
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("root").isNull() | (F.col("row") == F.col("first.row"))).alias("kept_row"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class left, in its own columns.

    Rows that repeat both id and text leave one row; texts without words stay.
    """
    marked = near_duplicates(docs, id_col, text_col, shingle, percent)
    copies = marked.groupBy("row").agg(F.max("kept_row").alias("kept"), F.count("*").alias("n")).where("n > 1 or not kept")
    scratch = Scratch(docs.sparkSession)
    copies = scratch.store(copies.select("row", (F.col("kept") & (F.col("n") > 1)).alias("repeated")), "copies")
    row = F.xxhash64(id_col, text_col)
    single = docs.join(copies, row == copies["row"], "left_anti")
    repeated = docs.select(row.alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).join(copies.where("repeated"), "row", "left_semi")
    return single.union(repeated.groupBy("row").agg(F.first("doc").alias("doc")).select("doc.*"))
