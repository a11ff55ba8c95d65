"""Word sequences of several lengths as features, compared classifiers, and the audit of labelled comments."""

from collections import defaultdict

from pyspark.sql import functions as F

from reviewlens.operators import datasets, metrics, word_tables
from reviewlens.plans import label_jobs, model_jobs


def test_confusion_matrix_has_every_cell(spark):
    schema = "label int, prediction int"
    got = lambda rows: [tuple(r) for r in metrics.confusion_matrix(spark.createDataFrame(rows, schema)).collect()]
    assert got([(0, 0), (0, 0), (0, 1)]) == [(0, 3, 2, 1), (1, 0, 0, 0)]
    assert got([]) == [(0, 0, 0, 0), (1, 0, 0, 0)]


def test_comparison_covers_all_test_rows(spark, sf_small, tmp_path):
    rows = model_jobs.compare_classifiers(spark, sf_small, str(tmp_path / "models")).collect()
    assert {(r.model, r.features, r.label) for r in rows} == {(m, f, y) for m in ("tree", "logistic") for f in ("pairs", "words_and_pairs") for y in (0, 1)}
    tests = {r.label: r["count"] for r in model_jobs.labelled_rows(spark, sf_small, splits=("test",)).groupBy("label").count().collect()}
    assert all(r.predicted_0 + r.predicted_1 == r.rows == tests.get(r.label, 0) for r in rows)
    assert len(list((tmp_path / "models").iterdir())) == 4


def audited(rows):
    copies = defaultdict(list)
    for row in rows:
        copies[row[3]].append(row)
    for i, split, label, text in rows:
        others = [r for r in copies[text] if r[0] != i]
        leaked = split != "train" and any(r[1] == "train" for r in others)
        yield i, len(others), leaked, label is not None and any(r[2] not in (None, label) for r in others)


def test_audit_finds_leaks_and_contradictions(spark, sf_odd):
    rows = [(1, "train", 0, "a"), (2, "test", 0, "a"), (3, "dev", None, "a"), (4, "test", 1, "b"), (5, "test", 0, "b"), (6, "dev", None, "b"), (7, "train", 1, "c"), (8, None, 1, "c"), (9, "dev", 1, "d")]
    got = datasets.audit_copies(spark.createDataFrame(rows, "sample_id long, split string, label int, text string"))
    assert sorted(map(tuple, got.drop("split", "label", "text").collect())) == sorted(audited(rows))
    texts = label_jobs.training_texts(spark, sf_odd).where(F.length("text") > 0).select("sample_id", "split", "label", "text")
    assert sorted(map(tuple, label_jobs.audit_labelled_comments(spark, sf_odd).collect())) == sorted(audited([tuple(r) for r in texts.collect()]))


def test_audit_of_more_texts_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(word_tables, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(word_tables, "COMMON_WORDS", 2)
    rows = [(i, ("train", "test")[i % 2], i % 3 % 2, f"text {i * i % 7}") for i in range(30)]
    got = datasets.audit_copies(spark.createDataFrame(rows, "sample_id long, split string, label int, text string"))
    assert sorted(map(tuple, got.drop("split", "label", "text").collect())) == sorted(audited(rows))
