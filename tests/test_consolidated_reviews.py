"""Current reviews from all sources, crawl gaps and rule counts, against plain Python on small made-up rows."""

import datetime as dt
import json
import random

import pytest

from reviewlens.operators import cleaning, crawl
from reviewlens.plans import feed_jobs, stream_jobs
from reviewlens.sources.dictionaries import CleaningResources
from reviewlens.sources.tables import read_table

UTC = dt.timezone.utc
PAGE = "page_id long, item_id long, shop_id long, page_offset int, page_limit int, fetched_at timestamp, status int, body string"


def at(hour):
    return dt.datetime(2025, 3, 1, hour, tzinfo=UTC)


def body(*reviews):
    return json.dumps({"data": {"ratings": list(reviews)}})


def test_crawl_gaps_equal_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(crawl, "BLOCK", 16)
    rng = random.Random(3)
    rows = []
    for i in range(400):
        bodies = [body({"orderid": 1}), body(None), body(), "{}", None]
        rows.append((i, rng.randrange(40), 1, rng.randrange(-5, 60), rng.choice([0, 3, 10, 40]), at(1), rng.choice([200, 200, 200, 500]), rng.choices(bodies, [6, 1, 1, 1, 1])[0]))
    rows.append((400, 99, 1, 0, 10, at(1), 500, None))
    want = {}
    for _, item, _, offset, limit, _, status, text in rows:
        seen = want.setdefault(item, set())
        if status == 200 and text and json.loads(text).get("data", {}).get("ratings"):
            seen.update(p for p in range(offset, offset + limit) if p >= 0)
    want = {k: (min(set(range(200)) - s), max(s, default=-1) + 1, len(set(range(max(s, default=-1) + 1)) - s)) for k, s in want.items()}
    got = {r.item_id: tuple(r)[1:] for r in crawl.crawl_gaps(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == want


RULES = {
    "emoticon": [(":)", "🙂"), (":))", "😄"), ("🙂", "vui")],
    "phrase_abbr": [("a b", "c"), ("c", "a b"), ("a b", "d")],
    "token_abbr": [("okela", "ok"), ("ok", "ổn"), ("okela", "x"), ("ổn", "okela")],
}


def test_rules_count_where_they_meet_the_text(spark):
    res = CleaningResources(stop_words={}, rules=RULES, lexicon=[])
    texts = ["hay :))", "a b", "ok ok", "okela", "", None, "khac"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [sorted(map(tuple, r.hits)) for r in cleaning.rule_hits(rows, "t", res).collect()]
    assert got == [
        [("emoticon", 0), ("emoticon", 2)],
        [("phrase_abbr", 0), ("phrase_abbr", 1), ("phrase_abbr", 2)],
        [("token_abbr", 1), ("token_abbr", 3)],
        [("token_abbr", 0), ("token_abbr", 1), ("token_abbr", 3)],
        [], [], [],
    ]


def test_steps_in_the_callers_order(spark, sf_small):
    serving = feed_jobs.custom_clean_sentiment(spark, sf_small, cleaning.SERVING_STEPS)
    plain = feed_jobs.batch_review_sentiment(spark, sf_small).drop("order_id")
    assert serving.exceptAll(plain).isEmpty() and plain.exceptAll(serving).isEmpty()
    res = CleaningResources(rules={"emoji_word": [("👍", "tốt")]})
    row = spark.createDataFrame([("đẹp👍",)], "t string")
    assert cleaning.custom_profile(feed_jobs.EMOJI_AS_WORDS, res).apply(row, "t", "o").first().o == "đẹp tốt"
    with pytest.raises(ValueError, match="unknown cleaning step"):
        cleaning.custom_profile(["lowercase", "shout"], res)


def test_every_batch_is_reported(spark, sf_small):
    rows = stream_jobs.stream_result_latency(spark, sf_small).collect()
    assert sum(r.records for r in rows) == read_table(spark, sf_small, "feed_messages").count()
    assert all(r.records > 0 and r.processing_ms >= 0 for r in rows)
