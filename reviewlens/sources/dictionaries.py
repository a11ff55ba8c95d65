"""Stop words, rewrite rules, the compound lexicon and ambiguous terms.

These are small caller-supplied tables. Loading them validates keys (rules
without a usable key are quarantined), and :class:`CleaningResources` collects
them once, behind a row-count check, so cleaning can compile them into literal
expressions. The resources serialize to JSON so a trained model can carry the
exact cleaning it was trained with.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table

# Rule sets of the rewrite table.
EMOTICON = "emoticon"
EMOJI_WORD = "emoji_word"
TOKEN_ABBR = "token_abbr"
PHRASE_ABBR = "phrase_abbr"
# Stop-word lists: compounds written with a space, or joined with '_'.
SPACE_LIST = "space"
UNDERSCORE_LIST = "underscore"

# Dictionaries are compiled into expressions; refuse anything larger.
MAX_DICTIONARY_ROWS = 200_000


def read_stop_words(stop_words: DataFrame) -> DataFrame:
    """Distinct (list_name, word), words exactly as stored (no trimming)."""
    return stop_words.select("list_name", "word").distinct()


def split_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rules, quarantined rules): a rule needs a non-null, non-empty key."""
    cols = ["rule_set", "priority", "key", "value"]
    unusable = F.col("key").isNull() | (F.length("key") == 0)
    return rules.where(~unusable).select(*cols), rules.where(unusable).select(*cols)


def _bounded_collect(df: DataFrame, what: str):
    """Collect a small table, reading at most one row past the bound."""
    rows = df.limit(MAX_DICTIONARY_ROWS + 1).collect()
    if len(rows) > MAX_DICTIONARY_ROWS:
        raise ValueError(f"{what} has more than {MAX_DICTIONARY_ROWS} rows; too many to compile into expressions")
    return rows


@dataclass
class CleaningResources:
    """Everything the cleaning profiles need, as plain Python values."""

    stop_words: dict[str, list[str]] = field(default_factory=dict)
    rules: dict[str, list[tuple[str, str]]] = field(default_factory=dict)
    lexicon: list[str] = field(default_factory=list)

    def words(self, list_name: str) -> list[str]:
        return self.stop_words.get(list_name, [])

    def rule_list(self, rule_set: str) -> list[tuple[str, str]]:
        return [tuple(r) for r in self.rules.get(rule_set, [])]

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "CleaningResources":
        d = json.loads(text)
        return CleaningResources(
            stop_words=d["stop_words"],
            rules={k: [tuple(r) for r in v] for k, v in d["rules"].items()},
            lexicon=d["lexicon"],
        )

    @staticmethod
    def from_tables(stop_words: DataFrame, rewrite_rules: DataFrame, compound_lexicon: DataFrame) -> "CleaningResources":
        sw: dict[str, set[str]] = {}
        for r in _bounded_collect(stop_words.select("list_name", "word"), "stop_words"):
            sw.setdefault(r["list_name"], set()).add(r["word"])
        usable, _ = split_rules(rewrite_rules)
        rules: dict[str, list[tuple[str, str]]] = {}
        rows = _bounded_collect(usable, "rewrite_rules")
        for r in sorted(rows, key=lambda r: (r["rule_set"], r["priority"])):
            rules.setdefault(r["rule_set"], []).append((r["key"], r["value"] if r["value"] is not None else ""))
        lex = {r["entry"] for r in _bounded_collect(compound_lexicon.select("entry"), "compound_lexicon")}
        return CleaningResources(
            stop_words={k: sorted(v) for k, v in sw.items()}, rules=rules, lexicon=sorted(e for e in lex if e)
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "CleaningResources":
        return CleaningResources.from_tables(
            read_table(spark, folder, "stop_words"),
            read_table(spark, folder, "rewrite_rules"),
            read_table(spark, folder, "compound_lexicon"),
        )
