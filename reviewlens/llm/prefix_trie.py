"""Trie of conversation prefixes, to see what a cache of shared prefixes would save.

A node is a distinct sequence of first turns; its members are the conversations that
start with it. Conversations are dealt into shards, ranges of their ids. A shard
indexes (position, turn) to the bitset of its conversations that have the turn there.
From the root down, a node's bitset cut with the postings of the next position gives its
children, and its bits give members and ends. Shards then meet by path digest: each
node belongs to the shard of its smallest member, so sums over a subtree can be
taken inside every shard and added up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch

SHARD_CONVERSATIONS = 1024
SHARD_TURNS = 1 << 18
_ROOT = bytes(16)
_NODES = {
    "shard": pa.int64(), "place": pa.int64(), "parent": pa.int64(), "path": pa.binary(), "depth": pa.int64(),
    "chars": pa.int64(), "first": pa.int64(), "n_convs": pa.int64(), "is_leaf": pa.bool_(), "ends": pa.list_(pa.int64()),
}


class _Shard:
    """Some consecutive conversations; bit j of a bitset stands for the j-th."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[bytes]] = []
        self.chars: dict[bytes, int] = {}
        self.postings: dict[tuple[int, bytes], int] = defaultdict(int)
        self.n_turns = 0

    def add(self, conversation: int, turn: bytes | None, chars: int) -> None:
        if not self.ids or self.ids[-1] != conversation:
            self.ids.append(conversation)
            self.turns.append([])
        if turn is not None:
            self.postings[len(self.turns[-1]), turn] |= 1 << len(self.ids) - 1
            self.turns[-1].append(turn)
            self.chars[turn] = chars
            self.n_turns += 1

    def is_full(self) -> bool:
        return len(self.ids) >= SHARD_CONVERSATIONS or self.n_turns >= SHARD_TURNS

    def nodes(self) -> pa.RecordBatch:
        """All nodes, depth first; 'parent' is the place of a node's parent."""
        ending = defaultdict(int)
        for j, turns in enumerate(self.turns):
            ending[len(turns)] |= 1 << j
        rows, waiting = [], [((1 << len(self.ids)) - 1, 0, -1, _ROOT, 0)]
        while waiting:
            members, depth, parent, path, chars = waiting.pop()
            ends = members & ending[depth]
            rest, place = members & ~ends, len(rows)
            rows.append((self.ids[0], place, parent, path, depth, chars, self.ids[_lowest(members)], members.bit_count(), not rest, [self.ids[j] for j in _bits(ends)]))
            while rest:
                turn = self.turns[_lowest(rest)][depth]
                child = rest & self.postings[depth, turn]
                rest &= ~child
                waiting.append((child, depth + 1, place, blake2b(path + turn, digest_size=16).digest(), self.chars[turn]))
        return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), _NODES.values())], names=list(_NODES))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        for conversation, turn, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "chars"))):
            if shard.is_full() and shard.ids[-1] != conversation:
                yield shard.nodes()
                shard = _Shard()
            shard.add(conversation, turn, chars)
    if shard.ids:
        yield shard.nodes()


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Per node of a shard what its subtree there adds to the whole: leaves and saved characters, and its own children."""
    shard = shard.sort_by("place")
    parents, own = shard.column("parent").to_numpy(), shard.column("own").to_numpy()
    leaves = (own & shard.column("is_leaf").to_numpy()).astype(np.int64)
    saved = np.where(own, (shard.column("n_convs").to_numpy() - 1) * shard.column("chars").to_numpy(), 0)
    children = np.bincount(parents[1:][own[1:]], minlength=len(parents))
    sizes = np.ones(len(parents), np.int64)
    for i in range(len(parents) - 1, 0, -1):
        sizes[parents[i]] += sizes[i]
    first = np.arange(len(parents))
    below = lambda values: np.r_[0, np.cumsum(values)][first + sizes] - np.r_[0, np.cumsum(values)][first]
    above = shard.column("first").take(pa.array(np.maximum(parents, 0)))
    kept = shard.select(["path", "depth", "first", "n_convs"])
    sums = {"n_children": children, "n_leaves": below(leaves), "saved_chars": below(saved)}
    for name, values in sums.items():
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept.append_column("parent", above)


@dataclass
class PrefixTrie:
    """``nodes``: path (digest), depth, conv_id and parent_conv_id (smallest members), n_convs, n_children, n_leaves, saved_chars.

    ``ends``: path, shard and ``conv_ids``, the conversations that are over at a node; its
    lists, in the order of their shards, ascend.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> PrefixTrie:
    """The trie of all conversations in ``turns``, and of those in ``conversations`` (a table of ids) that have no turn.

    Turns stand in the order of ``turn_col``, null first; equal numbers stand in the
    order of a digest of the turn, so repeated rows are turns of their own. Null roles and
    texts count as empty. Ids are integers; rows without one are left out. ``saved_chars`` is
    summed over a node's subtree: for each node there, the characters of its last turn times
    its members but one. Texts are read once, whatever their length, and only their digests are
    shuffled. A task holds up to ``SHARD_CONVERSATIONS`` conversations, or one that is longer than
    ``SHARD_TURNS``. Without conversations there is no node. Other columns are not read.
    """
    scratch = Scratch(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), key.alias("key"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "key")
    schema = "shard long, place long, parent long, path binary, depth long, chars long, first long, n_convs long, is_leaf boolean, ends array<long>"
    found = scratch.store(ordered.select("conv_id", "key", "chars").mapInArrow(_shard_nodes, schema), "shard-nodes")

    whole = found.groupBy("path").agg(F.min("first").alias("first"), F.sum("n_convs").alias("n_convs"), F.min("is_leaf").alias("is_leaf"))
    local = found.select("shard", "place", "parent", "path", "depth", "chars", F.col("first").alias("own_first"))
    joined = local.join(whole, "path").withColumn("own", F.col("own_first") == F.col("first"))
    sums = joined.groupBy("shard").applyInArrow(_subtree_sums, "path binary, depth long, first long, n_convs long, n_children long, n_leaves long, saved_chars long, parent long")
    added = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")]
    same = [F.min(c).alias(c) for c in ("depth", "first", "n_convs", "parent")]
    nodes = scratch.store(sums.groupBy("path").agg(*same, *added), "nodes")
    parent = F.when(F.col("depth") > 0, F.col("parent"))
    return PrefixTrie(
        nodes.select("path", "depth", F.col("first").alias("conv_id"), parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_chars"),
        found.where(F.size("ends") > 0).select("path", "shard", F.col("ends").alias("conv_ids")),
    )


def end_digests(trie: PrefixTrie) -> DataFrame:
    """(path, ends_sha256) of nodes where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Lists are hashed as they stream by, so a node where most conversations end needs no more memory than others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("path").to_pylist(), batch.column("conv_ids").to_pylist()):
                if node == path:
                    digest.update(b",")
                else:
                    if path is not None:
                        done.append((path, digest.hexdigest()))
                    path, digest = node, sha256()
                digest.update(",".join(map(str, ids)).encode())
            if done:
                yield _digests(done)
        if path is not None:
            yield _digests([(path, digest.hexdigest())])

    ordered = trie.ends.repartition("path").sortWithinPartitions("path", "shard").select("path", "conv_ids")
    return ordered.mapInArrow(run, "path binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    paths, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(paths, pa.binary()), pa.array(digests)], names=["path", "ends_sha256"])
