"""Merkle manifest of a dataset: one root digest that vouches for every row.

Each row's digest is a leaf. The leaves of a group (such as a source) stand in
order, and every ``FAN`` consecutive nodes become one node, their digest, until
one is left: the group's root. Group roots form the dataset's root in the same
way. A row's proof is what stood beside it and beside its ancestors; with it,
anyone who trusts the root can check the row without the rest of the dataset.

Trees are cut into superblocks of ``SPAN`` consecutive nodes. On the way up a
superblock is reduced to its top node. On the way down its nodes are cogrouped
with the proof of that top node, so that reduction inside the block, joining of
the two parts of each proof and folding of a row's digest happen in one place and
no group exceeds ``SPAN`` nodes, however many rows a source has.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch

FAN = 16
SPAN = FAN**2
_NODE = "tree string, place long, size long, digest string"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (hex) of some columns; each counts as ``-`` if null, else as its length in bytes, ``:`` and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def fold(digest: str, proof: list[str]) -> str:
    """The root that a row's digest leads to; ``proof`` holds, level by level, what stands before and after its node."""
    for before, after in zip(proof[::2], proof[1::2]):
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A superblock's nodes, level by level, up to the one that stands for it in a tree whose lowest level has ``size`` nodes."""
    levels = [digests]
    while size > 1 and len(levels) <= 2:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _placed(scratch: Scratch, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` (tree, key, digest, ...) with their place in their tree by key and digest, nulls first, and the tree's size.

    Rows are numbered inside sorted ranges; only one count per range and tree is added up.
    """
    ranges = rows.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    numbered = scratch.store(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("n")), name)
    counts = numbered.groupBy("tree", "part").agg(F.min("n").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    counts = counts.select("tree", "part", before.alias("shift"), F.sum("rows").over(tree).alias("size"))
    # As text, keys pass through pandas unchanged, nulls beside them or not.
    others = [c for c in rows.columns if c != "key"]
    return scratch.store(numbered.join(counts, ["tree", "part"]).select(*others, F.col("key").cast("string").alias("key"), (F.col("n") + F.col("shift")).alias("place"), "size"), name)


def _superblock() -> Column:
    return F.floor(F.col("place") / SPAN).alias("block")


def _reduced(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("place"), int(block["size"].iat[0])
        digest = _levels(block["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iat[0] // SPAN, "size": -(-size // SPAN), "digest": digest})

    return nodes.select("tree", "place", "size", "digest", _superblock()).groupBy("tree", "block").applyInPandas(top, _NODE)


def _proven(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """Every node with its proof, given the proofs of the superblocks' top nodes (tree, place, proof, subroot, root).

    ``folded`` is where the node's ``received`` digest leads to.
    """
    carried = [c for c in ("key", "received") if c in nodes.columns]

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place").reset_index(drop=True)
        levels = _levels(block["digest"].tolist(), int(block["size"].iat[0]))
        rest, proofs = list(above["proof"].iat[0]), []
        for i in range(len(block)):
            proof = []
            for level in levels[:-1]:
                first = i - i % FAN
                proof += ["".join(level[first:i]), "".join(level[i + 1 : first + FAN])]
                i //= FAN
            proofs.append(proof + rest)
        out = block[["tree", "place", "digest", *carried]].assign(proof=proofs, subroot=above["subroot"].iat[0], root=above["root"].iat[0])
        if "received" in carried:
            out["folded"] = [fold(digest, proof) for digest, proof in zip(block["received"], proofs)]
        return out

    types = {f.name: f.dataType.simpleString() for f in nodes.schema}
    schema = ", ".join(["tree string, place long, digest string", *(f"{c} {types[c]}" for c in carried), "proof array<string>, subroot string, root string", *(["folded string"] if "received" in carried else [])])
    lower = nodes.select("tree", "place", "size", "digest", *carried, _superblock()).groupBy("tree", "block")
    return lower.cogroup(outer.select("tree", F.col("place").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")).applyInPandas(prove, schema)


def _climb(scratch: Scratch, nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the levels of superblocks above them; in the last, every tree has one node."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        levels.append(scratch.store(_reduced(levels[-1]), "superblocks"))
        largest = -(-largest // SPAN)
    return levels


def _descend(scratch: Scratch, levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Proofs of the lowest level's nodes, given those of each tree's top node."""
    for nodes in [*reversed(levels[1:-1]), levels[0]]:
        proofs = scratch.store(_proven(nodes, proofs), "proofs")
    return proofs


def dataset_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source", digest_col: str = "leaf", received_col: str = "received") -> DataFrame:
    """One row per input row: id, leaf, subroot, root, proof and folded_root.

    ``digest_col`` holds the rows' digests (see :func:`row_digest`) and
    ``received_col`` those of the copies to be checked: a copy is intact if its
    ``folded_root`` equals ``root``. Groups stand in the order of their names, bytewise,
    and rows in that of their ids; nulls come first, as a group of their own. Equal ids
    stand in the order of their digests, so repeated rows each have a place
    and any order of the input gives the same root. Texts count by their digests
    alone, whatever their length. An empty table gives an empty result. Other
    columns are not read.
    """
    scratch = Scratch(rows.sparkSession)
    # A mark before each name keeps the null group apart from one without a name, and first.
    tree = F.when(F.col(group_col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group_col).cast("string")))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("key"), F.col(digest_col).alias("digest"), F.col(received_col).alias("received"))
    levels = _climb(scratch, _placed(scratch, leaves, "leaves"))
    groups = _placed(scratch, levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), "groups")
    upper = _climb(scratch, groups)

    top = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = _descend(scratch, upper, top).select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    proven = _descend(scratch, levels, subroots)
    scratch.keep_only(proven)
    id_type = rows.select(F.col(id_col)).schema[0].dataType
    return proven.select(F.col("key").cast(id_type).alias("id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", F.col("folded").alias("folded_root"))
