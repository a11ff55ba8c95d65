"""How far a paged crawl of reviews has come, per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.pages import ratings_array

# Positions are joined up within blocks of this many, so that a product with very many pages isn't one task's work.
BLOCK = 1 << 16


def crawl_gaps(pages: DataFrame) -> DataFrame:
    """item_id, next_offset (first position that no page covers), reached (last covered position + 1) and missing
    (positions below it that no page covers).

    A page covers all positions it asked for if its ratings array holds anything. Items without such a page give zeros.
    """
    start = F.greatest(F.col("page_offset").cast("long"), F.lit(0))
    end = F.col("page_offset").cast("long") + F.col("page_limit")
    covers = (F.size("ratings") > 0) & (end > start)
    asked = ratings_array(pages).select("item_id", F.when(covers, F.struct(start.alias("start"), end.alias("end"))).alias("s"))
    blocks = F.sequence(F.floor(F.col("s.start") / BLOCK), F.floor((F.col("s.end") - 1) / BLOCK))
    parts = asked.select("item_id", "s", F.explode_outer(blocks).alias("block")).select(
        "item_id",
        "block",
        F.greatest(F.col("s.start"), F.col("block") * BLOCK).alias("start"),
        F.least(F.col("s.end"), (F.col("block") + 1) * BLOCK).alias("end"),
    )
    spans = parts.groupBy("item_id", "block", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("item_id", "block").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    joined = spans.withColumn("upto", F.coalesce(F.max("end").over(before), F.col("block") * BLOCK))
    last = F.max("end")
    per_block = joined.groupBy("item_id", "block").agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", "upto"), F.lit(0))).alias("covered"),
        F.coalesce(F.min(F.when(F.col("start") > F.col("upto"), F.col("upto"))), F.when(last < (F.col("block") + 1) * BLOCK, last)).alias("gap"),
        last.alias("end"),
    )
    # Blocks 0, 1, 2 ... without a hole have their own number as their place in the order.
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("block").asc_nulls_last())) - 1
    items = per_block.withColumn("in_row", F.col("block") == place).groupBy("item_id").agg(
        F.least(F.min("gap"), F.count_if("in_row") * BLOCK).alias("next_offset"),
        F.coalesce(F.max("end"), F.lit(0)).alias("reached"),
        F.coalesce(F.sum("covered"), F.lit(0)).alias("covered"),
    )
    return items.select("item_id", "next_offset", "reached", (F.col("reached") - F.col("covered")).alias("missing"))
