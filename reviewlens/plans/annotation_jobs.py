"""Jobs over the annotated abbreviation spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import datasets
from reviewlens.sources.tables import read_table


def _spans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "abbreviation_spans")


def union_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The train, dev and test splits as one bag with a split ordinal."""
    spans = _spans(spark, folder)
    parts = [spans.where(spans.split == s) for s in datasets.SPLIT_ORDER]
    rest = spans.where(~spans.split.isin(*datasets.SPLIT_ORDER))
    return datasets.union_splits(*parts, rest)


def dedupe_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.dedupe_keep_last(_spans(spark, folder))


# SQL statements of the same results (DuckDB dialect, tables as views).
UNION_SPLITS_SQL = """
SELECT abb, start_index, end_index, cmt, origin, split,
       CAST(CASE split WHEN 'train' THEN 0 WHEN 'dev' THEN 1 WHEN 'test' THEN 2 END AS INTEGER) AS split_no
FROM abbreviation_spans
"""

DEDUPE_KEEP_LAST_SQL = """
SELECT abb, start_index, end_index, cmt, origin,
       ['train', 'dev', 'test'][max(CASE split WHEN 'train' THEN 0 WHEN 'dev' THEN 1 WHEN 'test' THEN 2 END) + 1] AS split
FROM abbreviation_spans
GROUP BY abb, start_index, end_index, cmt, origin
"""
