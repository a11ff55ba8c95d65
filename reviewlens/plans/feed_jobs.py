"""Batch jobs over the landed review feed (``feed_messages``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import messages
from reviewlens.operators.cleaning import SERVING_STEPS, custom_profile, materialize, rule_hits, serving_profile
from reviewlens.operators.tone_marks import learn_spellings, restore_marks
from reviewlens.session import work_dir
from reviewlens.sources.dictionaries import EMOTICON, PHRASE_ABBR, TOKEN_ABBR, CleaningResources, split_rules
from reviewlens.sources.tables import read_table, spread

_EMOJI = SERVING_STEPS.index("remove_emoji")
# The serving order, with emoji read as words before what is left of them is removed.
EMOJI_AS_WORDS = (*SERVING_STEPS[:_EMOJI], "emoji_to_words", *SERVING_STEPS[_EMOJI:])


def decode_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """partition, offset, rating, comment, order_id, time and a corrupt flag."""
    return messages.decode_reviews(read_table(spark, folder, "feed_messages"))


def scored_feed(spark: SparkSession, folder: str, keep=("partition", "offset")) -> DataFrame:
    res = CleaningResources.load(spark, folder)
    decoded = messages.decode_reviews(spread(read_table(spark, folder, "feed_messages")), keep=keep)
    return messages.score_reviews(decoded, serving_profile(res))


def batch_review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every raw review message and score it with the keyword rule.

    One narrow stage: decode with an explicit schema (corrupt records flagged,
    never fatal), serving clean, keyword flag. No shuffle.
    """
    return scored_feed(spark, folder).select("partition", "offset", "processed_comment", "sentiment", "order_id")


def encode_results(spark: SparkSession, folder: str) -> DataFrame:
    """partition, offset and the JSON result message of each feed record."""
    scored = scored_feed(spark, folder)
    return scored.select(
        "partition", "offset", messages.encode_result_value(F.col("processed_comment"), F.col("sentiment")).alias("value")
    )


def decode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result messages decoded back into processed_comment and sentiment."""
    return messages.decode_results(encode_results(spark, folder))


def custom_clean_sentiment(spark: SparkSession, folder: str, steps: Sequence[str] = EMOJI_AS_WORDS) -> DataFrame:
    """Keyword sentiment of every feed record, cleaned by ``steps`` in the caller's order."""
    decoded = messages.decode_reviews(spread(read_table(spark, folder, "feed_messages")))
    scored = messages.score_reviews(decoded, custom_profile(steps, CleaningResources.load(spark, folder)))
    return scored.select("partition", "offset", "processed_comment", "sentiment")


def rewrite_rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rewrite rule of the serving profile, the feed records whose comment it rewrites; 0 for rules that never fire.

    Only the short lists of rules found per comment are kept and shuffled, counted before the shuffle.
    """
    decoded = messages.decode_reviews(spread(read_table(spark, folder, "feed_messages")))
    hits = materialize(rule_hits(decoded, "comment", CleaningResources.load(spark, folder)))
    counts = hits.select(F.explode("hits").alias("h")).groupBy("h.rule_set", "h.rule_no").agg(F.count(F.lit(1)).alias("comments"))
    usable, unusable = split_rules(read_table(spark, folder, "rewrite_rules").where(F.col("rule_set").isin(EMOTICON, PHRASE_ABBR, TOKEN_ABBR)))
    numbered = usable.withColumn("rule_no", F.row_number().over(Window.partitionBy("rule_set").orderBy("priority")) - 1)
    rules = numbered.unionByName(unusable, allowMissingColumns=True).join(counts, ["rule_set", "rule_no"], "left")
    return rules.select("rule_set", "priority", "key", "value", F.coalesce("comments", F.lit(0)).alias("comments"))


def restore_tone_marks(spark: SparkSession, folder: str, dictionary: str | None = None) -> DataFrame:
    """Feed comments with the tone marks that buyers left out, and how many words that changed.

    The spellings are learnt from all comments and written as a table to ``dictionary`` (by default a fresh
    folder under the session's checkpoint folder), which later runs can read.
    """
    dictionary = dictionary or work_dir(spark, "spellings")
    comments = messages.decode_reviews(read_table(spark, folder, "feed_messages")).select("partition", "offset", F.col("comment").alias("text"))
    learn_spellings(comments, "text").write.mode("overwrite").parquet(dictionary)
    return restore_marks(comments, "text", spark.read.parquet(dictionary)).select("partition", "offset", "text", "restored")
