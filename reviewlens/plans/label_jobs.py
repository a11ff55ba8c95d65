"""Jobs over the labelled corpus, the dictionaries and keyword-rule evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import keyword_flag
from reviewlens.operators import datasets, metrics
from reviewlens.operators.cleaning import materialize, serving_profile, training_profile
from reviewlens.session import work_dir
from reviewlens.sources import csv_files, dictionaries
from reviewlens.sources.dictionaries import CleaningResources
from reviewlens.sources.tables import read_table, spread


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_comments")


def labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.labelled_table(_labelled(spark, folder))


def collapse_labels(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.collapse_labels(labelled_table(spark, folder))


def training_texts(spark: SparkSession, folder: str, res: CleaningResources | None = None, splits: tuple[str, ...] = ()) -> DataFrame:
    """sample_id, split, collapsed label and training-cleaned text, for rows
    with text that is not null (label may be null), of ``splits`` or all."""
    res = res or CleaningResources.load(spark, folder)
    t = datasets.labelled_table(spread(_labelled(spark, folder))).where(F.col("free_text").isNotNull())
    t = t.where(F.col("split").isin(*splits)) if splits else t
    t = t.withColumn("label", datasets.collapse_label(F.col("label_id")))
    cleaned = training_profile(res).apply(t, "free_text", "text").select("sample_id", "split", "label", "text")
    return materialize(cleaned)


def drop_empty_text(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose training-cleaned text is neither null nor ''."""
    t = training_texts(spark, folder)
    return t.where(F.length("text") > 0).select("sample_id", "text")


def audit_labelled_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Per row with text: its copies after cleaning, and whether it leaks from training or contradicts a copy's label."""
    texts = training_texts(spark, folder).where(F.length("text") > 0)
    return datasets.audit_copies(texts).select("sample_id", "copies", "leaked", "conflict")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.preview_rows(_labelled(spark, folder), 5, "train")


# How many examples to show per label: 10 clean, 5 offensive, 5 hate.
EXAMPLES_PER_LABEL = {0: 10, 1: 5, 2: 5}


def examples_per_label(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.examples_per_label(labelled_table(spark, folder), EXAMPLES_PER_LABEL, "train")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct non-null texts per split and parsed label."""
    t = labelled_table(spark, folder)
    return t.groupBy("split", "label_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("free_text").alias("distinct_texts")
    )


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.read_stop_words(read_table(spark, folder, "stop_words"))


def read_dictionary(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Usable rewrite rules; rules without a usable key go to ``quarantine``
    (by default a fresh folder under the session's checkpoint folder)."""
    usable, rejected = dictionaries.split_rules(read_table(spark, folder, "rewrite_rules"))
    rejected.write.mode("overwrite").parquet(quarantine or work_dir(spark, "rule-quarantine"))
    return usable


def read_labelled_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the labelled corpus as one CSV file per split, then read it back
    with an explicit schema (quoted multi-line texts kept)."""
    target = target or work_dir(spark, "labelled-csv")
    csv_files.write_labelled_csv(_labelled(spark, folder), target)
    return csv_files.read_labelled_csv(spark, target)


def keyword_predictions(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """Keyword-rule predictions on a split: rows with text and a parsable label,
    label collapsed (2 -> 1), prediction = keyword sentiment of the serving clean."""
    res = CleaningResources.load(spark, folder)
    t = datasets.labelled_table(_labelled(spark, folder))
    t = t.where((F.col("split") == split) & F.col("free_text").isNotNull() & F.col("label_id").isNotNull())
    t = t.withColumn("label", datasets.collapse_label(F.col("label_id")))
    scored = serving_profile(res).apply(t, "free_text", "processed")
    return scored.select("sample_id", "label", keyword_flag(F.col("processed")).alias("prediction"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(keyword_predictions(spark, folder))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.summary(confusion_matrix(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder).select("accuracy")


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder).select("weighted_precision")


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder).select("weighted_recall")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder).select("weighted_f1")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(confusion_matrix(spark, folder))


# SQL statements of the same results (DuckDB dialect, tables as views), used to
# check the jobs above.
LABELLED_TABLE_SQL = """
SELECT sample_id, split, free_text,
       CASE WHEN regexp_full_match(trim(label_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(label_id) AS INTEGER) END AS label_id
FROM labelled_comments
"""

COLLAPSE_LABELS_SQL = """
SELECT sample_id, split, CASE WHEN label_id = 2 THEN 1 ELSE label_id END AS label_id
FROM (""" + LABELLED_TABLE_SQL + """) t
"""

LABEL_DISTRIBUTION_SQL = """
SELECT split, label_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT free_text) AS BIGINT) AS distinct_texts
FROM (""" + LABELLED_TABLE_SQL + """) t
GROUP BY split, label_id
"""

PREVIEW_ROWS_SQL = """
SELECT sample_id, free_text, label_id FROM labelled_comments
WHERE split = 'train' ORDER BY sample_id LIMIT 5
"""

EXAMPLES_PER_LABEL_SQL = """
SELECT label, CAST(rank AS INTEGER) AS rank, sample_id, free_text FROM (
  SELECT label_id AS label, sample_id, free_text,
         row_number() OVER (PARTITION BY label_id ORDER BY sample_id) AS rank
  FROM (""" + LABELLED_TABLE_SQL + """) t
  WHERE split = 'train' AND label_id IN (0, 1, 2)
) r
WHERE rank <= CASE label WHEN 0 THEN 10 ELSE 5 END
"""

READ_STOP_WORDS_SQL = "SELECT DISTINCT list_name, word FROM stop_words"

READ_DICTIONARY_SQL = """
SELECT rule_set, priority, key, value FROM rewrite_rules WHERE key IS NOT NULL AND length(key) > 0
"""
