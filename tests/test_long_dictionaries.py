"""Long rule lists and lexicons against plain replacement and compiled patterns."""

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import rewrite
from reviewlens.operators import word_tables


def replaced(text, pairs):
    for key, value in pairs:
        text = text.replace(key, value)
    return text


@pytest.mark.parametrize("letters", ["ab", "ab ", "abc:)é"])
def test_only_rules_that_can_fire_equal_all_rules(spark, monkeypatch, letters):
    monkeypatch.setattr(rewrite, "_NESTED_LIMIT", 0)
    monkeypatch.setattr(rewrite, "_INDEXED_KEY", 4)
    r = random.Random(letters)
    word = lambda least, most: "".join(r.choices(letters, k=r.randrange(least, most)))
    texts = ["", None, "a" * 50] + [word(0, 25) for _ in range(150)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for _ in range(12):
        pairs = [(word(1, 6), word(0, 5)) for _ in range(r.randrange(1, 14))]
        got = [x[0] for x in rows.select(rewrite.ordered_replace(F.col("text"), pairs, pad_value=False)).collect()]
        assert got == [None if t is None else replaced(t, pairs) for t in texts], pairs


def test_thousands_of_rules(spark):
    r = random.Random(4)
    rules = [(f"k{i}", f"k{i + 1}" if i % 50 else f"v{i}") for i in range(1, 2001)]
    texts = [" ".join(f"k{r.randrange(3000)}" for _ in range(8)) for _ in range(50)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(rewrite.expand_phrases(F.col("text"), rules)).collect()
    want = [" ".join(replaced(f" {t} ", [(f" {k} ", f" {v} ") for k, v in rules]).split()) for t in texts]
    assert [x[0] for x in got] == want


@pytest.mark.parametrize("broadcast_rows", [word_tables.BROADCAST_ROWS, 0])
def test_lexicon_tables_equal_the_compiled_pattern(spark, broadcast_rows):
    r = random.Random(6)
    entries = [" ".join(r.choices("abcd", k=r.randrange(1, 5))) for _ in range(25)] + ["a  b", None, "", " c d ", "x"]
    texts = [None, "", "  ", "a\tb\n c"] + [" ".join(r.choices(["a", "b", "c", "d", "e", ""], k=r.randrange(15))) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, word string")
    got = word_tables.segment_words(rows, "text", "out", spark.createDataFrame([(e,) for e in entries], "entry string"), broadcast_rows)
    want = rows.withColumn("out", rewrite.segment_words(F.col("text"), rewrite.compile_lexicon(entries)))
    assert sorted(map(tuple, got.select(want.columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_lexicon_of_hundreds_of_thousands(spark):
    lexicon = spark.range(300_000).select(F.concat(F.lit("s"), "id", F.lit(" t"), F.col("id") % 7).alias("entry"))
    rows = spark.createDataFrame([("s5 t5 s5 t6 s299999 t0 s299999 t1",), ("none",)], "text string")
    got = word_tables.segment_words(rows, "text", "out", lexicon)
    assert {r.out for r in got.collect()} == {"s5_t5 s5 t6 s299999 t0 s299999 t1".replace("s299999 t%d" % (299999 % 7), "s299999_t%d" % (299999 % 7)), "none"}
