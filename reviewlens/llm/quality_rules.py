"""Rule measures of documents, judged by limits that follow each language and source.

Instead of fixed cutoffs, every group of documents gets its own limits from
mergeable quantile sketches of its measures: a document is dropped if one of
them lies far outside the group's usual spread. Everything here is DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\f\r"
# Groups with fewer documents share the limits of their language.
LEAST_GROUP = 100
REACH = 5.0
# Measures, and the least spread that counts for each; differences below it are noise.
SPREADS = {"word_length": 0.2, "symbol_share": 0.05, "repeated_lines": 0.1}


def _bind(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more among the words."""

    def count(w: Column) -> Column:
        place = F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0)))
        windows = F.transform(place, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.when(F.size(w) < 4, F.lit(0)).otherwise(_bind(F.sort_array(windows), covered))

    def covered(s: Column) -> Column:
        same = lambda x, i, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
        twice = F.filter(s, lambda x, i: same(x, i, i + 1) | ((i > 0) & same(x, i, i - 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + 2)))))

    return _bind(words, count)


def rule_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the counts that the rules use; null has no words or lines.

    Added columns replace those of the same name: n_words, word_chars (code points
    in words), n_symbols (characters of ``#*$%&|<>``), n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one) and n_repeat_words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    measures = {
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "by_words": _bind(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_window_words(w).alias("repeated"))),
        "by_lines": _bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
    }
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    counted = docs.select(F.struct(*others).alias("doc"), F.struct(*(v.alias(k) for k, v in measures.items())).alias("m"))
    added = {
        "n_words": F.col("m.by_words.n"),
        "word_chars": F.col("m.by_words.chars"),
        "n_symbols": F.col("m.n_symbols"),
        "n_lines": F.col("m.by_lines.n"),
        "n_dup_lines": F.col("m.by_lines.n") - F.col("m.by_lines.distinct"),
        "n_repeat_words": F.col("m.by_words.repeated"),
    }
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != text_col and c not in added]
    return counted.select(*kept, *(v.cast("long").alias(k) for k, v in added.items()))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", language_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The measures of every document with base_failed and kept.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. Other documents are dropped if a measure is further from the median of
    their language and source than ``REACH`` times the distance between its
    quartiles. Null languages and sources are groups like others; groups of fewer
    than ``LEAST_GROUP`` documents use the sketches of their whole language. Repeated rows are
    documents of their own. Other columns stay, whatever their names, unless they are added here.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = Scratch(docs.sparkSession).store(rule_measures(docs, text_col).withColumn("base_failed", failed), "measures")
    values = {
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbol_share": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    keys = measured.where(~F.col("base_failed")).select(F.col(language_col).alias("group_language"), F.col(source_col).alias("group_source"), *(v.alias(k) for k, v in values.items()))
    sketches = keys.groupBy("group_language", "group_source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in values))
    whole = sketches.groupBy("group_language").agg(*(F.kll_merge_agg_double(k).alias(f"all_{k}") for k in values)).withColumnRenamed("group_language", "whole_language")
    sketches = sketches.join(whole, F.col("group_language").eqNullSafe(F.col("whole_language")))
    chosen = lambda k, q: F.kll_sketch_get_quantile_double(F.when(F.col("n") >= LEAST_GROUP, F.col(k)).otherwise(F.col(f"all_{k}")), F.lit(q))
    limits = sketches.select(
        "group_language", "group_source",
        *(chosen(k, 0.5).alias(f"middle_{k}") for k in values),
        *(F.greatest(chosen(k, 0.75) - chosen(k, 0.25), F.lit(SPREADS[k])).alias(f"spread_{k}") for k in values),
    )
    limits = Scratch(docs.sparkSession).store(limits, "limits")
    usual = F.lit(True)
    for k, v in values.items():
        usual = usual & (F.abs(v - F.col(f"limits.middle_{k}")) <= REACH * F.col(f"limits.spread_{k}"))
    own = lambda c: F.col(f"docs.`{c}`")
    same_group = own(language_col).eqNullSafe(F.col("limits.group_language")) & own(source_col).eqNullSafe(F.col("limits.group_source"))
    judged = measured.alias("docs").join(limits.alias("limits"), same_group, "left")
    return judged.select(*(own(c) for c in measured.columns if c != "kept"), (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))
