"""Streams equal their batch forms; models reload identically; abbreviation
occurrences match a plain-Python scan."""

import os
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import abbreviation_jobs, feed_jobs, model_jobs, stream_jobs
from reviewlens.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_stream_sentiment_equals_batch(spark, odd):
    cols = ["partition", "offset", "processed_comment", "sentiment"]
    assert _rows(stream_jobs.stream_sentiment(spark, odd), cols) == _rows(feed_jobs.batch_review_sentiment(spark, odd), cols)


def test_stream_source_lands_every_record(spark, small):
    landed = _rows(stream_jobs.stream_source(spark, small), ["partition", "offset", "key", "value"])
    src = _rows(read_table(spark, small, "feed_messages"), ["partition", "offset", "key", "value"])
    assert landed == src


def test_dedupe_keeps_smallest_offset(spark, odd):
    best = {}
    for r in read_table(spark, odd, "feed_messages").collect():
        k = (r["partition"], r["key"], r["value"])
        best[k] = min(best.get(k, r["offset"]), r["offset"])
    got = stream_jobs.dedupe_redelivered(spark, odd).collect()
    assert sorted((r["partition"], r["offset"]) for r in got) == sorted((k[0], v) for k, v in best.items())


def test_hourly_windows_count_every_record(spark, small):
    got = stream_jobs.sentiment_by_item_window(spark, small)
    assert got.agg(F.sum("messages")).first()[0] == read_table(spark, small, "feed_messages").count()
    batch = feed_jobs.scored_feed(spark, small, keep=("partition", "offset", "timestamp", "key"))
    want = batch.groupBy(F.col("key").cast("string").alias("item_key"), F.window("timestamp", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("sentiment").alias("scored"),
        F.sum(F.when(F.col("sentiment") == 1, 1).otherwise(0)).cast("long").alias("positive"))
    cols = ["item_key", "window_start", "messages", "scored", "positive"]
    assert _rows(got, cols) == _rows(want, cols)


def test_saved_model_predicts_the_same(spark, small):
    rows = model_jobs.save_load_model(spark, small).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def test_score_text_threshold(spark, small):
    for r in model_jobs.score_text(spark, small).collect():
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == (1 if r["probability"] > 0.5 else 0)


def test_cross_validate_rows_sum_to_train(spark, small):
    cv = model_jobs.cross_validate(spark, small).collect()
    train = model_jobs.labelled_rows(spark, small).where("split = 'train'").count()
    for m in ("tree", "logistic"):
        assert sum(r["rows"] for r in cv if r["model"] == m) == train


def test_locate_matches_plain_scan(spark, odd):
    abbs = sorted(r[0] for r in read_table(spark, odd, "ambiguous_terms").collect() if r[0])
    want = set()
    for r in read_table(spark, odd, "labelled_comments").collect():
        t = r["free_text"]
        if t is None:
            continue
        t = t[:8000]
        for a in abbs:
            for m in re.finditer("(?=" + re.escape(a) + ")", t):
                s = m.start()
                if (s == 0 or t[s - 1] == " ") and (s + len(a) == len(t) or t[s + len(a)] == " "):
                    want.add((r["sample_id"], a, s, s + len(a)))
    got = {tuple(r) for r in abbreviation_jobs.locate_abbreviations(spark, odd).collect()}
    assert got == want


def test_expansions_restore_to_the_comment(spark, small):
    pred = abbreviation_jobs.predict_expansion(spark, small).collect()
    text = {r["sample_id"]: r["text"] for r in abbreviation_jobs.expand_in_context(spark, small).collect()}
    src = {r["sample_id"]: r["free_text"] for r in read_table(spark, small, "labelled_comments").collect()}
    occ = {}
    for r in pred:
        occ.setdefault(r["sample_id"], []).append(r)
    for sid, t in text.items():
        s = src[sid]
        ex = sorted(occ.get(sid, []), key=lambda r: r["start_index"])
        # Undo the splice left to right, tracking the shift of each expansion.
        shift = 0
        for r in ex:
            a, e = r["start_index"] + shift, r["expansion"]
            assert t[a : a + len(e)] == e
            t = t[:a] + r["abb"] + t[a + len(e) :]
            shift += len(r["abb"]) - len(r["abb"])
        assert t == s
    senses = {}
    for r in abbreviation_jobs.annotations(spark, small).where("origin is not null").collect():
        senses.setdefault(r["abb"], set()).add(r["origin"])
    ok = sum(1 for r in pred if r["expansion"] in senses.get(r["abb"], set()))
    assert ok >= 0.9 * len(pred)


def test_span_mask_and_splice(spark, odd):
    for r in abbreviation_jobs.span_mask(spark, odd).collect():
        assert r["positions"] == [p for p in range(r["start_index"], r["end_index"]) if p < 8000]
    for r in abbreviation_jobs.splice_expansions(spark, odd).collect():
        c = r["cmt"]
        assert r["expanded"] == c[: r["start_index"]] + r["origin"] + c[r["end_index"] :]


def test_expansion_model_beats_most_common_sense(spark, data_root):
    rows = abbreviation_jobs.expansion_accuracy(spark, os.path.join(data_root, "sf0.01")).collect()
    n = sum(r["rows"] for r in rows)
    model = sum(r["rows"] * r["model_accuracy"] for r in rows) / n
    base = sum(r["rows"] * r["baseline_accuracy"] for r in rows) / n
    assert model > base


def test_tree_beats_majority_share(spark, data_root):
    preds = model_jobs.train_tree_classifier(spark, os.path.join(data_root, "sf0.01")).collect()
    acc = sum(r["label"] == r["prediction"] for r in preds) / len(preds)
    labels = [r["label"] for r in preds]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    assert acc > majority


def test_monitor_sees_every_result_once(spark, small):
    cols = ["partition", "offset", "processed_comment", "sentiment"]
    seen = _rows(stream_jobs.stream_monitor(spark, small), cols)
    assert seen == _rows(feed_jobs.decode_results(spark, small), cols)
