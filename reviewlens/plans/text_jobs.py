"""Text-rule jobs over the labelled comment corpus.

Each job reads ``labelled_comments`` (and the dictionaries it needs) and returns
``sample_id`` with the rule applied to ``free_text``. They run one narrow
projection per row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.operators import word_tables
from reviewlens.operators.cleaning import apply_step, serving_profile, training_profile
from reviewlens.sources.dictionaries import TOKEN_ABBR, CleaningResources, split_rules
from reviewlens.sources.tables import read_table, spread

# A compiled map of token rules is searched entry by entry, so only short lists are compiled.
COMPILED_RULES = 2_000


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "labelled_comments").select("sample_id", "free_text"))


def _step_job(name: str, needs_resources: bool = True):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        res = CleaningResources.load(spark, folder) if needs_resources else CleaningResources()
        return apply_step(_comments(spark, folder), name, res, "free_text", "text").select("sample_id", "text")

    job.__name__ = name
    job.__doc__ = f"sample_id and text = {name}(free_text) over labelled_comments."
    return job


squeeze_spaces = _step_job("squeeze_spaces", False)
strip_boilerplate = _step_job("strip_boilerplate", False)
remove_stop_words = _step_job("remove_stop_words")
lowercase = _step_job("lowercase", False)
emoticons_to_emoji = _step_job("emoticons_to_emoji")
remove_urls = _step_job("remove_urls", False)
remove_emails = _step_job("remove_emails", False)
remove_tags = _step_job("remove_tags", False)
drop_digit_tokens = _step_job("drop_digit_tokens", False)
strip_sentence_punct = _step_job("strip_sentence_punct", False)
normalize_laughter = _step_job("normalize_laughter", False)
expand_phrases = _step_job("expand_phrases")
remove_emoji = _step_job("remove_emoji", False)
collapse_repeats = _step_job("collapse_repeats", False)
strip_symbols = _step_job("strip_symbols", False)
emoji_to_words = _step_job("emoji_to_words")
segment_words = _step_job("segment_words")


def expand_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """sample_id and text with abbreviations expanded; a long list of rules is joined instead of compiled."""
    usable, _ = split_rules(read_table(spark, folder, "rewrite_rules"))
    rules = usable.where(F.col("rule_set") == TOKEN_ABBR).select("priority", "key", "value").distinct()
    if rules.limit(COMPILED_RULES + 1).count() > COMPILED_RULES:
        return word_tables.expand_abbreviations(_comments(spark, folder), "free_text", "text", rules).select("sample_id", "text")
    compiled = CleaningResources(rules={TOKEN_ABBR: [(r["key"], r["value"] or "") for r in rules.orderBy("priority").collect()]})
    return apply_step(_comments(spark, folder), "expand_abbreviations", compiled, "free_text", "text").select("sample_id", "text")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """sample_id and tokens: the words of segment_words(free_text)."""
    seg = segment_words(spark, folder)
    return seg.select("sample_id", text.tokens(F.col("text")).alias("tokens"))


def clean_for_serving(spark: SparkSession, folder: str) -> DataFrame:
    res = CleaningResources.load(spark, folder)
    return serving_profile(res).apply(_comments(spark, folder), "free_text", "text").select("sample_id", "text")


def clean_for_training(spark: SparkSession, folder: str) -> DataFrame:
    res = CleaningResources.load(spark, folder)
    return training_profile(res).apply(_comments(spark, folder), "free_text", "text").select("sample_id", "text")


def keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """sample_id, processed (serving-cleaned text) and sentiment (contains 'tốt')."""
    res = CleaningResources.load(spark, folder)
    out = serving_profile(res).apply(_comments(spark, folder), "free_text", "processed")
    return out.select("sample_id", "processed", text.keyword_flag(F.col("processed")).alias("sentiment"))


def _flag_job(fn, name):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _comments(spark, folder).select("sample_id", fn(F.col("free_text")).alias("flag"))

    job.__name__ = name
    return job


flag_repeated_char = _flag_job(text.flag_repeated_char, "flag_repeated_char")
flag_has_space = _flag_job(text.flag_has_space, "flag_has_space")
flag_non_alpha = _flag_job(text.flag_non_alpha, "flag_non_alpha")


# SQL statements of the same results (DuckDB dialect, tables as views).
FLAG_HAS_SPACE_SQL = "SELECT sample_id, contains(free_text, ' ') AS flag FROM labelled_comments"

LOWERCASE_SQL = "SELECT sample_id, lower(free_text) AS text FROM labelled_comments"
