import random
import re

from reviewlens.llm.decontamination import contamination, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=13):
    out = set()
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for i in range(max(1, len(w) - size + 1)) if w else ():
                window = w[i : i + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        found.discard(None)
        out.add((doc, len(own), len(hit), tuple(sorted(map(str, found))), bool(hit) and 20 * len(hit) >= len(own)))
    return out


def test_hits_equal_brute_force(spark):
    r = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "abcde" for b in "éxyz"]
    text = lambda n: " ".join(r.choices(vocabulary, k=n))
    items = [(i, text(r.choice([1, 2, 3, 5, 13, 14, 30]))) for i in range(14)] + [(3, text(20)), (None, text(15)), (40, None), (41, " -- "), (42, "a a a a a a a a a a a a a a a")]
    docs = []
    for i in range(60):
        parts = [text(r.randrange(0, 80))]
        for _ in range(r.randrange(3)):
            passage = words(r.choice(items)[1])
            parts += [", ".join(passage[r.randrange(3) :]).upper() if r.random() < 0.5 else "\n".join(passage), text(r.randrange(0, 200))]
        docs.append((i, r.choice([" ", "; "]).join(parts)))
    docs += [(90, None), (91, ""), (92, "..."), (93, "É éa " + "a " * 40)]
    frame = spark.createDataFrame([(i, t, "z", 5) for i, t in docs], "doc_id long, text string, key string, n int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(frame, bench).collect()
    assert len(got) == len(docs)
    assert {(g.id, g.n_words, g.n_hit, tuple(g["items"]), g.contaminated) for g in got} == brute_force(docs, items)
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {k.doc_id for k in kept.collect()} == {g.id for g in got if not g.contaminated}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, none).collect()] == [(3, 0, False)]
    assert contamination(docs.limit(0), none.union(docs)).count() == 0
