import random
from hashlib import sha256

import pyarrow as pa

from reviewlens.llm import prefix_trie as P

SCHEMA = "conv_id long, turn int, role string, text string, path string, first int"


def expected(conversations):
    """Every prefix with its members, found by trying all."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(convs), len(prefix), parent, len(convs), len(children), leaves, saved, sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows, key=repr)


def nodes(spark, rows, ids=None):
    # Columns named like the operator's own must not matter.
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(7)
    trie = P.prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None)
    found = trie.nodes.join(P.end_digests(trie), "path", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_trie_equals_trying_all_prefixes(spark):
    r = random.Random(1)
    conversations = {c: [(r.choice(["user", "bot"]), r.choice(["a", "bb", "", "ü😀"])) for _ in range(r.randrange(6))] for c in r.sample(range(10_000), 400)}
    conversations |= {c: [("user", "same"), ("bot", "answer" * 50_000)] for c in range(20_000, 20_150)}
    conversations[30_000] = [("user", "again")] * 300
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    assert nodes(spark, rows, conversations) == expected(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, "x"), (1, 3, "u", None), (2, 0, "", "x"), (2, 1, "u", ""), (2, 1, "u", ""), (None, 0, "u", "lost"), (3, 5, "u", "b"), (3, 5, "u", "a"), (4, 9, "u", "a"), (4, 9, "u", "b")]
    got = nodes(spark, rows)
    tied = next(d for d in ([("u", "a"), ("u", "b")], [("u", "b"), ("u", "a")]) if expected({1: [("", "x"), ("u", "")], 2: [("", "x"), ("u", ""), ("u", "")], 3: d, 4: d}) == got)
    assert tied
    assert nodes(spark, []) == []
    assert nodes(spark, [], [5, 6]) == [(5, 0, None, 2, 0, 1, 0, sha256(b"5,6").hexdigest())]


def test_shards_are_cut_between_conversations():
    turn = lambda c: {"conv_id": c, "key": b"0123456789abcdef", "chars": 1}
    batch = pa.RecordBatch.from_pylist([turn(c) for c in range(P.SHARD_CONVERSATIONS + 5) for _ in range(2)])
    first, second = P._shard_nodes(iter([batch.slice(0, 2047), batch.slice(2047)]))
    assert first.column("n_convs").to_pylist() == [P.SHARD_CONVERSATIONS] * 3
    assert second.column("n_convs").to_pylist() == [5] * 3
    assert second.column("ends").to_pylist()[2] == list(range(P.SHARD_CONVERSATIONS, P.SHARD_CONVERSATIONS + 5))
