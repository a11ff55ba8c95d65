"""Classification metrics as distributed aggregations.

Predictions are scanned once into a confusion table (label, prediction,
count); every metric and the report are small aggregates over that table.
Class precision with no predictions, or recall with no support, is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts for every (label, prediction) pair of classes, zero cells included.

    Classes are the values seen as label or prediction. The class grid is built
    by exploding the (small) class set of a one-row aggregate, then the counts
    are joined onto it.
    """
    p = predictions.select(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction"))
    counts = p.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    classes = counts.select(
        F.array_distinct(F.array_union(F.collect_set("label"), F.collect_set("prediction"))).alias("c")
    )
    grid = classes.select(F.explode("c").alias("label"), "c").select("label", F.explode("c").alias("prediction"))
    return (
        grid.join(counts, ["label", "prediction"], "left")
        .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def confusion_matrix(predictions: DataFrame, classes: tuple[int, ...] = (0, 1), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per true label: label, rows and a column predicted_<class> for each class, zeros included."""
    hits = lambda row, column=None: F.count_if((F.col(label) == row) & (F.lit(True) if column is None else F.col(prediction) == column))
    cells = lambda row: [F.lit(row).alias("label"), hits(row).alias("rows"), *(hits(row, c).alias(f"predicted_{c}") for c in classes)]
    return predictions.agg(F.array(*(F.struct(*cells(row)) for row in classes)).alias("m")).select(F.inline("m"))


def per_class(confusion: DataFrame) -> DataFrame:
    """class, support, tp, predicted, precision, recall, f1 and n (all rows)."""
    by_label = confusion.groupBy(F.col("label").alias("class")).agg(
        F.sum("count").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count"))).alias("tp")
    )
    by_pred = confusion.groupBy(F.col("prediction").alias("class")).agg(F.sum("count").alias("predicted"))
    total = confusion.agg(F.sum("count").alias("n"))
    # The one-row total is attached through a constant key (an equi-join on a
    # single-row side, broadcast by size).
    c = by_label.join(by_pred, "class", "full")
    c = c.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").drop("_k")
    c = c.select(
        "class",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.col("n").cast("long").alias("n"),
    )
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    c = c.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return c.withColumn("f1", f1)


def summary(confusion: DataFrame) -> DataFrame:
    """One row: n, accuracy and support-weighted precision, recall and F1."""
    pc = per_class(confusion)
    w = F.col("support") / F.col("n")
    return pc.agg(
        F.max("n").alias("n"),
        F.coalesce(F.sum("tp") / F.max("n"), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.sum(w * F.col("precision")), F.lit(0.0)).alias("weighted_precision"),
        F.coalesce(F.sum(w * F.col("recall")), F.lit(0.0)).alias("weighted_recall"),
        F.coalesce(F.sum(w * F.col("f1")), F.lit(0.0)).alias("weighted_f1"),
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg'."""
    pc = per_class(confusion)
    rows = pc.select(
        F.col("class").cast("string").alias("row_name"), "precision", "recall", "f1", F.col("support").cast("long")
    )
    s = summary(confusion)
    acc = s.select(
        F.lit("accuracy").alias("row_name"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.col("accuracy").alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    macro = pc.agg(
        F.lit("macro avg").alias("row_name"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.max("n").cast("long").alias("support"),
    )
    weighted = s.select(
        F.lit("weighted avg").alias("row_name"),
        F.col("weighted_precision").alias("precision"),
        F.col("weighted_recall").alias("recall"),
        F.col("weighted_f1").alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)
