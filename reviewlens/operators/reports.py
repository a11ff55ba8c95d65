"""Quality and summary reports over the feed and the stored pages.

All are grouped aggregations with algebraic aggregates (count, sum, min, max,
sketches), so partial aggregation runs before the shuffle and a hot product key
never moves its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.messages import decode_reviews, item_key
from reviewlens.sources import pages as page_ops


def feed_quality(records: DataFrame) -> DataFrame:
    """Per partition: records, corrupt, null_key, null_comment, na_fields,
    repeats, min_offset, max_offset.

    Copies share key and value, so each distinct (partition, key, value) is
    decoded once after a first grouping; repeats are the copies beyond the
    first of each group.
    """
    groups = records.groupBy("partition", "key", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    dec = decode_reviews(groups, keep=("partition", "key", "n", "lo", "hi"))
    na = (F.col("rating") == "N/A") | (F.col("comment") == "N/A") | (F.col("order_id") == "N/A")
    n = F.col("n")
    return dec.groupBy("partition").agg(
        F.sum(n).alias("records"),
        F.sum(F.when(F.col("corrupt"), n).otherwise(0)).alias("corrupt"),
        F.sum(F.when(F.col("key").isNull(), n).otherwise(0)).alias("null_key"),
        F.sum(F.when(~F.col("corrupt") & F.col("comment").isNull(), n).otherwise(0)).alias("null_comment"),
        F.sum(F.when(~F.col("corrupt") & F.coalesce(na, F.lit(False)), n).otherwise(0)).alias("na_fields"),
        F.sum(n - 1).alias("repeats"),
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
    ).select(
        "partition",
        *[F.col(c).cast("long").alias(c) for c in ("records", "corrupt", "null_key", "null_comment", "na_fields", "repeats")],
        "min_offset",
        "max_offset",
    )


def page_quality(pages: DataFrame) -> DataFrame:
    """Per HTTP status: pages, usable (a ratings array), items, skipped_elements
    (non-object elements) and repeated (an earlier fetch of the same item and
    page offset exists)."""
    arr = page_ops.ratings_array(pages)
    earliest = F.min("fetched_at").over(Window.partitionBy("item_id", "page_offset"))
    per_page = arr.select(
        "status",
        F.col("ratings").isNotNull().alias("usable"),
        F.coalesce(F.size(F.filter("ratings", lambda e: F.schema_of_variant(e).startswith("OBJECT"))), F.lit(0)).alias(
            "items"
        ),
        F.coalesce(
            F.size(F.filter("ratings", lambda e: ~F.schema_of_variant(e).startswith("OBJECT"))), F.lit(0)
        ).alias("skipped"),
        (F.col("fetched_at") > earliest).alias("repeated"),
    )
    return per_page.groupBy("status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("usable").cast("long")).alias("usable"),
        F.sum("items").cast("long").alias("items"),
        F.sum("skipped").cast("long").alias("skipped_elements"),
        F.sum(F.col("repeated").cast("long")).alias("repeated"),
    )


def sentiment_summary(scored: DataFrame, by: str) -> DataFrame:
    """messages, corrupt, scored (non-null sentiment), positive and
    positive_share (null when nothing was scored) per ``by``."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("corrupt").cast("long")).alias("corrupt"),
        F.count("sentiment").alias("scored"),
        F.sum(F.when(F.col("sentiment") == 1, 1).otherwise(0)).cast("long").alias("positive"),
    ).withColumn("positive_share", F.try_divide(F.col("positive"), F.col("scored")).cast("double"))


def approx_distinct_orders(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per product key."""
    valid = decoded.where(F.col("order_id").isNotNull() & (F.col("order_id") != "N/A"))
    return valid.groupBy("item_key").agg(F.approx_count_distinct("order_id", rsd).alias("distinct_orders"))


def approx_length_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of comment length (code points)
    per product key; each answer is a length that occurs in the group."""
    c = decoded.where(F.col("comment").isNotNull()).withColumn("len", F.length("comment"))
    q = c.groupBy("item_key").agg(F.percentile_approx("len", [0.5, 0.95], accuracy).alias("q"))
    return q.select("item_key", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"))


def with_item_key(records: DataFrame) -> DataFrame:
    return records.withColumn("item_key", item_key(F.col("key")))


def sentiment_agreement(scored: DataFrame, key: str) -> DataFrame:
    """Per ``key``: records, those with both ``sentiment`` and ``model_sentiment`` (compared), and of these the
    positive ones by either and the equal ones."""
    keyword, model = F.col("sentiment"), F.col("model_sentiment")
    both = keyword.isNotNull() & model.isNotNull()
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(both).alias("compared"),
        F.count_if(both & (keyword == 1)).alias("keyword_positive"),
        F.count_if(both & (model == 1)).alias("model_positive"),
        F.count_if(keyword == model).alias("agree"),
    )
