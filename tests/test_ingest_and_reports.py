"""Decoding, page flattening, CSV parsing, metrics and reports, checked against
plain-Python readings of the same rows."""

import csv
import io
import json
import os
from datetime import datetime, timezone

import pytest

from reviewlens.operators import metrics
from reviewlens.plans import annotation_jobs, feed_jobs, label_jobs
from reviewlens.sources import pages
from reviewlens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _decode(v):
    if v is None:
        return (None, None, None, None, True)
    try:
        o = json.loads(bytes(v).decode("utf-8"))
    except Exception:
        return (None, None, None, None, True)
    if not isinstance(o, dict):
        return (None, None, None, None, True)

    def s(x):
        if x is None:
            return None
        return x if isinstance(x, str) else json.dumps(x)

    return (s(o.get("rating")), s(o.get("comment")), s(o.get("orderid")), s(o.get("time")), False)


def test_decode_reviews_matches_json(spark, odd):
    raw = {(r["partition"], r["offset"]): r["value"] for r in read_table(spark, odd, "feed_messages").collect()}
    got = feed_jobs.decode_reviews(spark, odd).collect()
    assert len(got) == len(raw)
    for r in got:
        assert (r["rating"], r["comment"], r["order_id"], r["time"], r["corrupt"]) == _decode(raw[(r["partition"], r["offset"])])


def test_batch_sentiment_null_and_corrupt(spark, odd):
    rows = feed_jobs.batch_review_sentiment(spark, odd).collect()
    dec = {(r["partition"], r["offset"]): r for r in feed_jobs.decode_reviews(spark, odd).collect()}
    for r in rows:
        d = dec[(r["partition"], r["offset"])]
        if d["comment"] is None:
            assert r["processed_comment"] is None and r["sentiment"] is None
        else:
            assert r["sentiment"] == (1 if "tốt" in r["processed_comment"] else 0)


def test_result_messages_round_trip(spark, odd):
    a = {(r[0], r[1]): (r[2], r[3]) for r in feed_jobs.batch_review_sentiment(spark, odd).select("partition", "offset", "processed_comment", "sentiment").collect()}
    b = {(r[0], r[1]): (r[2], r[3]) for r in feed_jobs.decode_results(spark, odd).collect()}
    assert a == b


def _items(body):
    try:
        o = json.loads(body)
    except Exception:
        return None
    if not isinstance(o, dict) or not isinstance(o.get("data"), dict):
        return None
    arr = o["data"].get("ratings")
    return arr if isinstance(arr, list) else None


def test_numbers_of_pages_stay_as_written(spark):
    numbers = ["4.50", "1e2", "-0.0", "123456789012345678901234567890", "1E+400", "0", "5"]
    # Bodies made up for the test; strings hold what looks like numbers, quotes and brackets.
    item = '{"rating_star": %s, "comment": "a \\"4.50\\", [1.0]: 2e1\\\\", "orderid": [1.0, {"x1": -2.50}], "ctime": %s}'
    good = ['{"data": {"ratings": [%s]}}' % (item % (n, c)) for n, c in [*((n, "1") for n in numbers), ("1", "1.0"), ("1", "60")]]
    page = '{"data": {"ratings": [{"rating_star": 1}]}}'
    bad = ["01", "1.", ".5", "1e", "+1", "1 2", "-"]
    bodies = good + ['{"data": {"ratings": [{"rating_star": %s}]}}' % n for n in bad]
    bodies += [page + "]", page + page, page + ", 1", page + "], [1", page.replace('"data"', "1: 2, \"data\""), "5", "", "[" + page + "]", page[:-1]]
    rows = spark.createDataFrame([(i, 1, 1, None, 200, b) for i, b in enumerate(bodies)], "page_id int, item_id int, shop_id int, fetched_at timestamp, status int, body string")
    got = {r.page_id: r for r in pages.project_reviews(rows).collect()}
    assert sorted(got) == list(range(len(good)))
    assert [got[i].rating for i in range(len(numbers))] == numbers
    assert {r.comment for r in got.values()} == {'a "4.50", [1.0]: 2e1\\'}
    assert {r.orderid for r in got.values()} == {'[1.0,{"x1":-2.50}]'}
    assert [got[i].time for i in range(len(numbers) - 1, len(good))] == ["1970-01-01 00:00:01", "N/A", "1970-01-01 00:01:00"]
    sent = {r.page_id: r.value for r in pages.encode_reviews(rows).collect()}
    assert all(sent[i].startswith('{"rating": %s, ' % n) for i, n in enumerate(numbers))


def test_labelled_csv_round_trip(spark, odd, tmp_path):
    back = label_jobs.read_labelled_csv(spark, odd, str(tmp_path / "lab"))
    src = read_table(spark, odd, "labelled_comments").orderBy("sample_id").collect()
    by_split = {}
    for r in src:
        by_split.setdefault(r["split"], []).append((r["free_text"] or None, r["label_id"] or None))
    got = {}
    for r in back.orderBy("split", "row_no").collect():
        got.setdefault(r["split"], []).append((r["free_text"], r["label_id"]))
    assert got == by_split


def test_metrics_fixture(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    preds = spark.createDataFrame(rows, "label int, prediction int")
    s = metrics.summary(metrics.confusion_counts(preds)).first()
    assert round(s["accuracy"], 6) == 0.7
    assert round(s["weighted_precision"], 6) == 0.695238
    assert round(s["weighted_recall"], 6) == 0.7
    assert round(s["weighted_f1"], 6) == 0.690110


def test_confusion_includes_zero_cells(spark):
    preds = spark.createDataFrame([(0, 0), (1, 0)], "label int, prediction int")
    got = {(r[0], r[1]): r[2] for r in metrics.confusion_counts(preds).collect()}
    assert got == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    rep = {r["row_name"]: r for r in metrics.classification_report(metrics.confusion_counts(preds)).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["accuracy"]["f1"] == 0.5


def test_dedupe_keep_last(spark, odd):
    rows = annotation_jobs.dedupe_keep_last(spark, odd).collect()
    keys = [(r["abb"], r["start_index"], r["end_index"], r["cmt"], r["origin"]) for r in rows]
    assert len(keys) == len(set(keys))
    order = {"train": 0, "dev": 1, "test": 2}
    latest = {}
    for r in read_table(spark, odd, "abbreviation_spans").collect():
        k = (r["abb"], r["start_index"], r["end_index"], r["cmt"], r["origin"])
        latest[k] = max(latest.get(k, -1), order[r["split"]])
    assert {k: order[r["split"]] for k, r in zip(keys, rows)} == latest
