"""Lookups of words in tables of any size, against plain loops."""

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import rewrite
from reviewlens.operators import word_tables as W


def test_running_totals(spark):
    for n in (0, 1, 2, 3, 17, 64):
        numbers = random.Random(n).choices(range(9), k=n)
        got = spark.range(1).select(W.running_totals(F.lit(numbers) if n else F.array().cast("array<int>"), 64)).first()[0]
        assert got == [sum(numbers[: i + 1]) for i in range(n)]


def located(text, terms, width):
    text = (text or "")[:width]
    return {
        (a, s, s + len(a))
        for a in terms
        if a
        for s in range(len(text) - len(a) + 1)
        if text.startswith(a, s) and (s == 0 or text[s - 1] == " ") and (s + len(a) == len(text) or text[s + len(a)] == " ")
    }


def test_terms_of_several_words_overlap(spark):
    r = random.Random(1)
    terms = ["a", "a a", "a  b", " a", "b ", "é😀", "a a a", "", None, "a", "ab", "a\tb"]
    texts = ["a a a", "a  b", "", None, " ", "a\tb a", "😀 é😀 a"] + ["".join(r.choices(["a", "b", " ", "é😀", "\t"], k=r.randrange(14))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = W.locate_terms(rows, "text", spark.createDataFrame([(t,) for t in terms], "abb string"), 9).collect()
    assert len(found) == len(set(found))
    assert {tuple(x) for x in found} == {(i, *hit) for i, t in enumerate(texts) for hit in located(t, terms, 9)}


def test_tens_of_thousands_of_terms(spark):
    r = random.Random(2)
    words = [f"w{i}" for i in range(70_000)]
    terms = set(words[:45_000]) | {f"{r.choice(words)} {r.choice(words[:50])}" for _ in range(5_000)}
    texts = [" ".join(r.choices(words, k=20) + r.choices(words[:50], k=20)) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    table = spark.createDataFrame([(t,) for t in terms], "abb string")
    want = set()
    for i, text in enumerate(texts):
        cut, at = text.split(" "), 0
        for k, word in enumerate(cut):
            want |= {(i, t, at, at + len(t)) for t in (word, " ".join(cut[k : k + 2])) if t in terms}
            at += len(word) + 1
    assert {tuple(x) for x in W.locate_terms(rows, "text", table, 8000).collect()} == want


@pytest.mark.parametrize("broadcast_rows", [W.BROADCAST_ROWS, 0])
def test_rule_tables_equal_compiled_rules(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(W, "COMMON_WORDS", 3)
    r = random.Random(3)
    letters = [*"abcdefgh", "", " ", "x y"]
    for _ in range(3):
        rules = [(r.choice(letters), r.choice(letters)) for _ in range(40)]
        chain = [(f"c{i}", f"c{i + 1}") for i in range(30)]
        rules += chain + chain[::-1]
        texts = [None, "", "  ", "c0 c7\n c29  z"] + [" ".join(r.choices([*letters, "c3"], k=r.randrange(12))) for _ in range(60)]
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "id long, text string")
        table = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rules)] + [(900, None, "x"), (901, "", "y")], "priority int, key string, value string")
        got = W.expand_abbreviations(rows, "text", "out", table, broadcast_rows)
        assert got.columns == ["id", "text", "out"]
        want = rows.withColumn("out", rewrite.expand_abbreviations(F.col("text"), rules))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_large_dictionary_in_a_stream(spark, tmp_path):
    spark.createDataFrame([(1, "w5 other W5"), (2, "w249999"), (3, None)], "id int, text string").write.parquet(str(tmp_path / "in"))
    rules = spark.range(250_000).select(F.col("id").alias("priority"), F.concat(F.lit("w"), "id").alias("key"), F.concat(F.lit("v"), "id").alias("value"))

    def expand(batch, _):
        W.expand_abbreviations(batch, "text", "out", rules).write.mode("append").parquet(str(tmp_path / "out"))

    stream = spark.readStream.schema("id int, text string").parquet(str(tmp_path / "in"))
    stream.writeStream.foreachBatch(expand).option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    assert {(r.id, r.out) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(1, "v5 other W5"), (2, "v249999"), (3, None)}
