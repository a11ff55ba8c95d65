import random
from hashlib import sha256

from pyspark.sql import functions as F

from reviewlens.llm.manifest import FAN, SPAN, dataset_manifest, fold, row_digest

SCHEMA = "doc_id long, source string, text string, tree string, place long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes``, and each node's siblings on the way up, joined."""
    beside, over = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(over):
            run = nodes[at - at % FAN : at - at % FAN + FAN]
            beside[i] += "".join(run[: at % FAN] + run[at % FAN + 1 :])
        over = [at // FAN for at in over]
        nodes = [digest("".join(nodes[i : i + FAN])) for i in range(0, len(nodes), FAN)]
    return nodes[0], beside


def expected(rows):
    """Per row (sorted): id, leaf, subroot, root and joined siblings, from one list per source."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:3]), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = [climb([x[2] for x in sorted(groups[s])]) for s in names]
    root, beside = climb([top for top, _ in inner])
    return sorted((str(x[3]), x[2], inner[i][0], root, inner[i][1][k] + beside[i]) for i, s in enumerate(names) for k, x in enumerate(sorted(groups[s])))


def manifest(spark, rows, received="text"):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    digests = table.select("*", row_digest("doc_id", "source", "text").alias("leaf"), row_digest("doc_id", "source", received).alias("received"))
    return dataset_manifest(digests).collect()


def check(spark, rows):
    got = manifest(spark, rows)
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, "".join(r.proof)) for r in got) == expected(rows)
    assert all(r.folded_root == r.root == fold(r.leaf, r.proof) for r in got)


def test_manifest_equals_whole_trees_in_memory(spark):
    r = random.Random(1)
    sizes = {"large": SPAN * FAN + 3, "b": SPAN + 1, "é": SPAN, "": FAN + 1, "z": FAN, "one": 1, None: 2}
    rows = [(i * 3 + (1 << 60), s, r.choice(["Some text", "", None, "ü😀" * 9]), "clash", 1) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "b", "x", None, None), (None, "b", "x", None, None), (None, None, None, None, None), (1 << 60, "b", "another with the same id", None, None)]
    check(spark, rows)


def test_many_sources_and_tiny_tables(spark):
    check(spark, [(i, f"s{i % (SPAN + 9)}", "long " * 300_000 if i == 5 else "x", None, None) for i in range(SPAN + 40)])
    check(spark, [(7, None, None, None, None)])
    check(spark, [(7, "a", "x", None, None), (8, "a", "y", None, None)])
    assert manifest(spark, []) == []


def test_altered_copies_lead_to_another_root(spark):
    rows = [(i, f"s{i % 3}", f"Text {i}" if i % 4 else "no capitals", None, None) for i in range(600)]
    got = manifest(spark, rows, F.lower("text"))
    assert {r.id for r in got if r.folded_root != r.root} == {i for i in range(600) if i % 4}
