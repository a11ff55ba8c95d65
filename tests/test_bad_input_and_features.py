"""Broken records, all made up for the test, and text features against plain counting."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import features, messages
from reviewlens.operators.disambiguate import fit_vocabulary, tfidf_long
from reviewlens.sources import pages


@pytest.mark.parametrize(
    "value, corrupt",
    [
        ('{"rating":"5"}', False), (' {"rating":5} \n', False), ("{}", False), ('{"comment":"a],[b}"}', False),
        ('{"rating":5} xyz', True), ("{'rating':'5'}", True), ('{"rating":NaN}', True), ('{"a":1}{"b":2}', True), ('{"a":1},{"b":2}', True),
        ('{"a":1}],[{"b":2}', True), ('{"a":1}} x', True), ("[]", True), ('[{"a":1}]', True), ("5", True), ("null", True), ("", True), (None, True), ('{"a":1', True),
    ],
)
def test_only_one_whole_json_object_is_a_message(spark, value, corrupt):
    row = spark.createDataFrame([(0, 1, value)], "partition int, offset long, value string")
    assert messages.decode_reviews(row).first().corrupt is corrupt


def test_numbers_keep_their_json_text(spark):
    values = ['{"rating":4.50}', '{"rating" : 1e2}', '{"rating":5}', '{"rating":"4.5"}', '{"comment":"\\"rating\\":4.50","rating":4.5}', '{"rating":null}', '{"rating":"5 sao."}']
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = [r.rating for r in messages.decode_reviews(rows).orderBy("offset").collect()]
    assert got == ["4.50", "1e2", "5", "4.5", "4.5", None, "5 sao."]


def test_page_bodies_and_times(spark):
    body = '{"data":{"ratings":[{"ctime":%s,"comment":"c"}]}}'
    bodies = [body % 1700000000000, body % 1700000000, body % 1700000000 + " text", body % -(10**18), '{"a":1,"a":2,' + (body % 0)[1:], body % 1 + "],[" + body % 2]
    rows = [(i, 7, 8, None, 200, b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "page_id int, item_id long, shop_id long, fetched_at timestamp, status int, body string")
    times = {r.page_id: r.time for r in pages.format_review_time(table).collect()}
    assert times == {0: "N/A", 1: "2023-11-14 22:13:20", 3: "N/A", 4: "N/A"}


DOCS = [(1, "a b a b c", 0), (2, "a b", 1), (3, "", 1), (4, "c c c c", 0), (5, "b a b", 1)]


def bigrams(text):
    words = text.split()
    return [f"{x} {y}" for x, y in zip(words, words[1:])]


def test_bigram_features_equal_plain_counting(spark):
    docs = features.with_bigrams(spark.createDataFrame(DOCS, "sample_id int, text string, label int"))
    documents = Counter(b for _, t, _ in DOCS for b in set(bigrams(t)))
    expected = {(i, b): n * math.log(6 / (documents[b] + 1)) for i, t, _ in DOCS for b, n in Counter(bigrams(t)).items()}
    assert {(r.sample_id, r.term): r.weight for r in features.tf_idf(docs).collect()} == pytest.approx(expected)
    per_row = {i: len(bigrams(t)) for i, t, _ in DOCS if bigrams(t)}
    assert {r.sample_id: r.n for r in features.hashed_counts(docs).groupBy("sample_id").agg(F.sum("count").alias("n")).collect()} == per_row
    for label in (0, 1):
        own = [bigrams(t) for _, t, x in DOCS if x == label]
        total, inside = Counter(b for t in own for b in t), Counter(b for t in own for b in set(t))
        ranked = sorted(total, key=lambda b: (-total[b], b))[:2]
        top = features.top_terms_per_label(docs, k=2).where(F.col("label") == label).orderBy("rank").collect()
        assert [(r.bigram, r.occurrences, r.documents) for r in top] == [(b, total[b], inside[b]) for b in ranked]


def test_vocabulary_weights_equal_plain_counting(spark):
    texts = ["aa bb aa", "bb cc", "zz x"]
    rows = spark.createDataFrame([(t,) for t in texts], "cmt string")
    got = {(r.cmt, r.term): r.weight for r in tfidf_long(rows, fit_vocabulary(rows, size=3)).collect()}
    idf = {"aa": math.log(4 / 2) + 1, "bb": math.log(4 / 3) + 1, "cc": math.log(4 / 2) + 1}
    expected = {}
    for t in texts:
        raw = {w: n * idf[w] for w, n in Counter(t.split()).items() if w in idf}
        expected |= {(t, w): v / math.sqrt(sum(x * x for x in raw.values())) for w, v in raw.items()}
    assert got == pytest.approx(expected)
