"""Labelled-corpus and annotation-table operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.word_tables import look_up

SPLIT_ORDER = ("train", "dev", "test")
SPAN_COLUMNS = ("abb", "start_index", "end_index", "cmt", "origin")


def parse_label(label: Column) -> Column:
    """Stored label text -> int: surrounding spaces removed, base-10 integer;
    null, empty or non-numeric text gives null."""
    t = F.trim(label)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int")).otherwise(F.lit(None).cast("int"))


def labelled_table(labelled: DataFrame) -> DataFrame:
    """sample_id, split, free_text and the integer label."""
    return labelled.select("sample_id", "split", "free_text", parse_label(F.col("label_id")).alias("label_id"))


def collapse_label(label: Column) -> Column:
    """Hate (2) merges into offensive (1); every other value is unchanged."""
    return F.when(label == 2, F.lit(1)).otherwise(label)


def collapse_labels(table: DataFrame) -> DataFrame:
    return table.select("sample_id", "split", collapse_label(F.col("label_id")).alias("label_id"))


def preview_rows(labelled: DataFrame, n: int = 5, split: str = "train") -> DataFrame:
    """The n rows of a split with the smallest sample_id (a top-k, not a sort)."""
    return labelled.where(F.col("split") == split).orderBy("sample_id").limit(n).select(
        "sample_id", "free_text", "label_id"
    )


def examples_per_label(table: DataFrame, per_label: dict[int, int], split: str = "train") -> DataFrame:
    """First k rows by sample_id for each listed label of a split.

    Rows are pre-filtered to the listed labels, then ranked per label; only the
    k smallest ids per label survive each task's partial top-k (Catalyst plans
    a window group limit), so a large class never moves whole to one task.
    """
    labels = list(per_label)
    k = F.create_map(*[x for lab in labels for x in (F.lit(lab), F.lit(per_label[lab]))])
    w = Window.partitionBy("label").orderBy("sample_id")
    rows = table.where((F.col("split") == split) & F.col("label_id").isin(labels)).select(
        F.col("label_id").alias("label"), "sample_id", "free_text"
    )
    ranked = rows.withColumn("rank", F.row_number().over(w))
    # The literal bound lets Catalyst keep only that many rows per label in
    # each task before the shuffle (a window group limit).
    top = ranked.where(F.col("rank") <= max(per_label.values()))
    return top.where(F.col("rank") <= F.element_at(k, F.col("label"))).select(
        "label", F.col("rank").cast("int").alias("rank"), "sample_id", "free_text"
    )


def split_ordinal(split: Column) -> Column:
    return F.when(split == "train", 0).when(split == "dev", 1).when(split == "test", 2).cast("int")


def union_splits(*splits: DataFrame) -> DataFrame:
    """Bag union by column name with the split ordinal (train 0, dev 1, test 2)."""
    out = splits[0]
    for s in splits[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out.withColumn("split_no", split_ordinal(F.col("split")))


def dedupe_keep_last(spans: DataFrame) -> DataFrame:
    """One row per distinct (abb, start_index, end_index, cmt, origin), null
    equal to null, labelled with its latest split in train, dev, test order.

    A plain grouped aggregation: partial aggregation collapses copies before
    the shuffle.
    """
    agg = spans.groupBy(*SPAN_COLUMNS).agg(F.max(split_ordinal(F.col("split"))).alias("_s"))
    split = F.element_at(F.array(*[F.lit(s) for s in SPLIT_ORDER]), F.col("_s") + 1)
    return agg.select(*SPAN_COLUMNS, split.alias("split"))


def audit_copies(rows: DataFrame, train: str = "train") -> DataFrame:
    """``rows`` (split, label, text) with what is wrong with their copies, the other rows of equal text.

    Adds copies (how many there are), leaked (a row outside the split ``train`` has a copy in it) and conflict (a copy
    has another label; null is none). Texts are counted first and looked up by digest, so a text that
    much of the table repeats doesn't fill one task.
    """
    by_text = rows.withColumn("word", F.sha2("text", 256))
    texts = by_text.groupBy("word").agg(
        F.count("*").alias("n"), F.coalesce(F.bool_or(F.col("split") == train), F.lit(False)).alias("trained"), F.coalesce(F.min("label") != F.max("label"), F.lit(False)).alias("labels_differ")
    )
    outside = ~F.col("split").eqNullSafe(train)
    found = look_up(by_text, texts)
    return found.select(*rows.columns, (F.col("n") - 1).alias("copies"), (outside & F.col("trained")).alias("leaked"), (F.col("label").isNotNull() & F.col("labels_differ")).alias("conflict"))
