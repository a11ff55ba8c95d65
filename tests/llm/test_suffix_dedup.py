import random

import numpy as np

from reviewlens.llm import suffix_dedup
from reviewlens.llm.suffix_dedup import LENGTH, RunQueue, remove_repeats, sorted_suffixes


def test_suffix_order_equals_sorting(monkeypatch):
    monkeypatch.setattr(RunQueue, "LIMIT", 20)
    r = random.Random(1)
    for letters in (b"ab", b"a", bytes(range(256)), b"abcd\xff\x00"):
        for size in (0, 1, 2, 30, 400):
            text = bytes(r.choices(letters, k=size))
            order = sorted_suffixes(np.frombuffer(text, np.uint8))
            assert sorted(order.tolist()) == list(range(size))
            prefixes = [text[i : i + LENGTH] for i in order.tolist()]
            assert prefixes == sorted(prefixes)


def test_every_string_is_in_one_passage_of_its_anchor(monkeypatch):
    r = random.Random(3)
    for block in (37, 1 << 20):
        monkeypatch.setattr(suffix_dedup, "_BLOCK", block)
        for _ in range(50):
            texts = [bytes(r.choices(b"ab", k=r.choice([0, 3, 49, 50, 51, 80, 200]))) for _ in range(r.randrange(1, 6))]
            data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
            places, anchors = [], {}
            for first, last, gram in zip(*(x.tolist() for x in suffix_dedup.passages(data, offsets))):
                for place in range(first, last + 1):
                    places.append(place)
                    anchors.setdefault(bytes(data[place : place + LENGTH]), set()).add(gram)
            assert places == [o + i for o, t in zip(offsets.tolist(), texts) for i in range(len(t) - LENGTH + 1)]
            assert all(len(grams) == 1 for grams in anchors.values())


def brute_force(rows):
    out = set()
    for doc, text in rows:
        data = (text or "").encode()
        earlier = [(t or "").encode() for d, t in rows if d is not None and doc is not None and d < doc]
        gone = set()
        for i in range(len(data) - LENGTH + 1):
            if any(data[i : i + LENGTH] in e for e in earlier):
                gone.update(range(i, i + LENGTH))
        out.add((doc, len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def made_up_rows():
    """Texts made up for the test that share passages, and a few odd ones."""
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdeé", k=r.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (9, 12, 20, 60)] + ["a" * 70, "ab" * 40, text(1) * 30]
    rows = []
    for i in range(70):
        parts = [text(r.randrange(15))]
        for _ in range(r.randrange(4)):
            passage = r.choice(passages)
            parts += [passage[r.randrange(6) : len(passage) - r.randrange(6)], text(r.randrange(12))]
        rows.append((i, "".join(parts)))
    rows += [(200, rows[5][1]), (200, rows[5][1]), (201, None), (202, ""), (None, passages[3]), (203, passages[3][:49]), (204, passages[3][:50]), (3, passages[2])]
    r.shuffle(rows)
    return rows


def check_removed_bytes(spark, rows):
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, row string")
    got = remove_repeats(docs).collect()
    assert len(got) == len(rows)
    sizes = lambda x: sum(s["end"] - s["start"] for s in x.spans or [])
    assert {(x.id, x.n_bytes, sizes(x), len(x.spans or []), bytes(x.kept)) for x in got} == brute_force(rows)


def test_removed_bytes_equal_brute_force(spark):
    check_removed_bytes(spark, made_up_rows())


def test_common_strings_are_split_over_tasks(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    sort = suffix_dedup.first_owners

    def counted(passages, owners):
        sizes.add(len(passages))
        return sort(passages, owners)

    monkeypatch.setattr(suffix_dedup, "first_owners", counted)
    monkeypatch.setattr(suffix_dedup, "COMMON_ROWS", 3)
    check_removed_bytes(spark, made_up_rows())
    before = sizes.value
    line = "A line that many of these documents share, word for word."
    check_removed_bytes(spark, [(i, f"{i * 7919:040d}{line}{i * 104729:040d}") for i in range(60)])
    assert before > 0 and sizes.value - before < 60


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_are_stored_without_digests(spark, monkeypatch):
    stored, store = {}, suffix_dedup.Scratch.store
    monkeypatch.setattr(suffix_dedup.Scratch, "store", lambda self, df, name: stored.update({name: df.columns}) or store(self, df, name))
    shared = "a passage of well over fifty bytes that both of these documents hold"
    docs = spark.createDataFrame([(1, f"one {shared}"), (2, f"two {shared}")], "doc_id long, text string")
    assert {r["doc"] for r in suffix_dedup.repeated_spans(docs).collect()} == {2}
    assert stored["passages"] == ["doc", "text_hash", "start", "gram", "passage"]
    assert stored["distinct-passages"] == ["gram", "passage", "doc", "last"]
