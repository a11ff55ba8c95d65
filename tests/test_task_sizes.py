"""How work and files are dealt over tasks."""

from pyspark.sql import functions as F
from reviewlens.sources import tables


def test_larger_tables_get_more_parts(spark, tmp_path, monkeypatch):
    spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t"))
    assert tables.spread(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "TASK_BYTES", 50_000)
    assert tables.spread(rows).rdd.getNumPartitions() > 20
    assert tables.spread(rows).count() == 20_000


def test_repeated_texts_get_more_parts(spark, tmp_path, monkeypatch):
    spark.range(20_000).select(F.lit("the same text").alias("text")).coalesce(1).write.parquet(str(tmp_path / "t"))
    monkeypatch.setattr(tables, "TASK_ROWS", 1_000)
    rows = tables.spread(spark.read.parquet(str(tmp_path / "t")))
    assert rows.rdd.getNumPartitions() == 20
    assert max(rows.rdd.glom().map(len).collect()) <= 1_100


def test_null_and_empty_arrays_give_no_rows(spark):
    rows = spark.createDataFrame([(1, ["a", None]), (2, []), (3, None)], "id int, found array<string>")
    assert sorted(map(tuple, tables.exploded(rows, ("id",), "found", "place", "element").collect())) == [(1, 0, "a"), (1, 1, None)]
