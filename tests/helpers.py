from pyspark.sql import functions as F


def apply_col(spark, fn, values):
    """Apply a Column -> Column function to a one-column table of values."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", fn(F.col("t")).alias("o")).collect()
    return [r["o"] for r in sorted(rows, key=lambda r: r["i"])]
