import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from reviewlens.llm.near_dedup import connected_components, drop_near_duplicates, near_duplicates, shingle_sets


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or {tuple(words)}


def classes(rows, size, percent=80):
    """Brute force: compare all pairs, then follow the links."""
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {(doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)}


def made_up_rows():
    """Texts made up for the test: unrelated ones, exact copies, chains of edits, copies near the limit."""
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = r.choices(vocabulary, k=r.choice([4, 12, 40, 200]))
        for _ in range(r.choice([1, 3, 12])):
            words = list(base)
            for _ in range(int(len(words) * r.choice([0, 0.02, 0.05, 0.1]))):
                words[r.randrange(len(words))] = r.choice(vocabulary)
            rows.append(" ".join(words))
        chain = list(base)
        for _ in range(4):
            chain[r.randrange(len(chain))] = r.choice(vocabulary)
            rows.append("\n".join(chain))
    # Close to one template, but mostly not to each other.
    template = [f"t{i}" for i in range(60)]
    for _ in range(40):
        edits = r.sample(range(60), r.choice([1, 2, 3, 4]))
        rows.append(" ".join(r.choice(vocabulary) if i in edits else w for i, w in enumerate(template)))
    rows += [None, "", " \t\n", "one", "ONE", "one two", "One  two", "É e", "é e", "One two three"]
    r.shuffle(rows)
    return list(enumerate(rows, 10))


def test_classes_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, node int")
    for size in (2, 5):
        got = near_duplicates(docs, shingle=size).collect()
        assert len(got) == len(rows)
        assert {(r.id, r.n_shingles, r.component_id) for r in got} == classes(rows, size)
        assert all(r.kept_row == (r.id == r.component_id) for r in got)


def test_one_document_of_each_class_stays_with_its_columns(spark):
    text = "a b c d e f g h"
    rows = [(1, text, "p"), (1, text, "p"), (2, text, "q"), (3, None, "r"), (4, "", "s"), (None, "x y z", "t"), (5, "x y z", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=repr) == sorted([(1, text, "p"), (3, None, "r"), (4, "", "s"), (5, "x y z", "u")], key=repr)


def test_short_texts_alone_in_their_slice():
    for n in range(7):
        (found,) = shingle_sets(pa.array([" ".join("abcdefg"[:n])]), 5)
        assert len(found) == (max(1, n - 4) if n else 0)


def test_table_of_one_short_text(spark):
    for text in ("one two", "one two three"):
        assert drop_near_duplicates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect() == [(1, text)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(100 + i, 100) for i in range(1, 30)] + [(129, 128)]
    found = {(r.node, r.root) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 130)}
