"""Cleaning profiles: ordered chains of text rules applied to a column.

A profile is a list of named steps, each a Column -> Column function from
:mod:`reviewlens.functions`. Applying a profile adds one projection per step,
so no step repeats the expression of the one before it; Catalyst fuses the
projections into a single narrow stage (no shuffle, no Python).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import rewrite, text
from reviewlens.sources.dictionaries import (
    EMOJI_WORD,
    EMOTICON,
    PHRASE_ABBR,
    SPACE_LIST,
    TOKEN_ABBR,
    UNDERSCORE_LIST,
    CleaningResources,
)

# A named step: one or more Column -> Column stages applied in order.
Step = tuple[str, Sequence[Callable[[Column], Column]]]


@dataclass
class CleaningProfile:
    name: str
    steps: Sequence[Step]
    resources: CleaningResources

    def apply(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` = the profile applied to ``input_col``."""
        tmp = f"__{output_col}_work"
        out = df.withColumn(tmp, F.col(input_col))
        for _, stages in self.steps:
            for fn in stages:
                out = out.withColumn(tmp, fn(F.col(tmp)))
        return out.withColumn(output_col, F.col(tmp)).drop(tmp)

    def step_names(self) -> list[str]:
        return [n for n, _ in self.steps]


def materialize(df: DataFrame) -> DataFrame:
    """Write a cleaned table to the session's checkpoint folder before
    filtering, joining or exploding it.

    Filters on a cleaned column (and those Catalyst infers from joins and
    explodes) are pushed below the projection that computes it, which would
    re-run the whole rewrite chain once per filter. A reliable checkpoint runs
    the chain once, cuts the lineage, holds no executor memory and survives
    the loss of an executor.
    """
    if df.isStreaming:
        return df
    from reviewlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Steps whose output has single inner spaces and no whitespace at the ends.
_SQUEEZING = {
    "remove_stop_words", "remove_stop_words_underscore", "emoticons_to_emoji", "remove_urls", "remove_emails",
    "remove_tags", "drop_digit_tokens", "strip_sentence_punct", "normalize_laughter", "expand_phrases",
    "remove_emoji", "collapse_repeats", "strip_symbols", "expand_abbreviations", "emoji_to_words",
    "segment_words", "squeeze_spaces",
}
# Steps whose output is whitespace tokens joined by single spaces.
_NORMALIZING = {"remove_stop_words", "remove_stop_words_underscore", "drop_digit_tokens", "expand_abbreviations", "segment_words"}
# Steps that keep their input squeezed if it was.
_PRESERVING = {"lowercase"}
# Steps that write values of a rule set into the text.
_WRITING = {"emoticons_to_emoji": EMOTICON, "expand_phrases": PHRASE_ABBR, "expand_abbreviations": TOKEN_ABBR, "emoji_to_words": EMOJI_WORD}


def _odd_space(name: str, res: CleaningResources) -> bool:
    """Whether the step may write whitespace other than spaces into a text."""
    return name in _WRITING and any(re.search(r"[^\S ]|[\x1c-\x1f]", v) for _, v in res.rule_list(_WRITING[name]))


def step(name: str, res: CleaningResources, squeezed: bool = False, normalized: bool = False) -> Step:
    """A named single step, bound to the dictionaries in ``res``.

    ``squeezed`` says the input is already squeezed, which lets rewrite steps
    skip rows holding nothing they could change; ``normalized`` says it has
    single spaces and no other whitespace, which spares looking for any.
    """
    lex = rewrite.compile_lexicon(res.lexicon)
    q, n = squeezed, normalized
    spaces = normalized and not _odd_space(name, res)
    table: dict[str, Callable[[Column], Column] | list] = {
        "strip_boilerplate": text.strip_boilerplate,
        "remove_stop_words": lambda c: text.remove_stop_words(c, res.words(SPACE_LIST), n),
        "remove_stop_words_underscore": lambda c: text.remove_stop_words(c, res.words(UNDERSCORE_LIST), n),
        "lowercase": text.lowercase,
        "emoticons_to_emoji": lambda c: rewrite.rewrite_with_rules(c, res.rule_list(EMOTICON), q, spaces),
        "remove_urls": lambda c: text.remove_urls(c, q, n),
        "remove_emails": lambda c: text.remove_emails(c, q, normalized=n),
        "remove_tags": lambda c: text.remove_tags(c, q, n),
        "drop_digit_tokens": lambda c: text.drop_digit_tokens(c, q, n),
        "strip_sentence_punct": lambda c: text.strip_sentence_punct(c, q, n),
        "normalize_laughter": lambda c: text.normalize_laughter(c, q, normalized=n),
        "expand_phrases": lambda c: rewrite.expand_phrases(c, res.rule_list(PHRASE_ABBR), q, spaces),
        "remove_emoji": lambda c: text.remove_emoji(c, q, n),
        "collapse_repeats": lambda c: text.collapse_repeats(c, q, n),
        "strip_symbols": lambda c: text.strip_symbols(c, q, n),
        "expand_abbreviations": lambda c: rewrite.expand_abbreviations(c, res.rule_list(TOKEN_ABBR), n, spaces),
        "emoji_to_words": lambda c: rewrite.rewrite_with_rules(c, res.rule_list(EMOJI_WORD), q, spaces),
        "segment_words": rewrite.segment_stages(lex, normalized),
        "squeeze_spaces": text.squeeze_spaces,
    }
    if name not in table:
        raise ValueError(f"unknown cleaning step {name!r}; known: {', '.join(sorted(table))}")
    fn = table[name]
    return name, (fn if isinstance(fn, list) else [fn])


# The rewrite chain shared by both profiles, in application order.
CORE_STEPS = (
    "emoticons_to_emoji",
    "remove_urls",
    "remove_emails",
    "remove_tags",
    "drop_digit_tokens",
    "strip_sentence_punct",
    "normalize_laughter",
    "expand_phrases",
    "emoticons_to_emoji",
    "remove_emoji",
    "collapse_repeats",
    "strip_symbols",
    "expand_abbreviations",
)

# Serving: headings and space-list stop words go first, before lower-casing.
SERVING_STEPS = ("strip_boilerplate", "remove_stop_words", "lowercase", *CORE_STEPS, "segment_words")
# Training: lower case first, segmentation, then the underscore stop-word list.
TRAINING_STEPS = ("lowercase", *CORE_STEPS, "segment_words", "remove_stop_words_underscore")


def profile(name: str, res: CleaningResources, keep_words=(), overrides: dict | None = None) -> CleaningProfile:
    """The named profile ('serving' or 'training') bound to ``res``.

    ``keep_words`` are removed from both stop-word lists first; the serving
    list holds the sentiment keyword and the negation 'không', so keeping them
    lets the keyword rule see text such as 'hàng tốt'.

    ``overrides`` maps a step name to a Column -> Column function used instead
    of the built-in step, for example a statistical word segmenter wrapped in a
    pandas UDF in place of ``segment_words``.
    """
    if keep_words:
        keep = set(keep_words)
        res = CleaningResources(
            stop_words={k: [w for w in v if w not in keep] for k, v in res.stop_words.items()},
            rules=res.rules,
            lexicon=res.lexicon,
        )
    return custom_profile({"serving": SERVING_STEPS, "training": TRAINING_STEPS}[name], res, name, overrides)


def custom_profile(names: Sequence[str], res: CleaningResources, name: str = "custom", overrides: dict | None = None) -> CleaningProfile:
    """A profile of the steps ``names``, applied in that order; steps may repeat. An unknown name is an error."""
    steps, squeezed, normalized = [], False, False
    for n in names:
        if overrides and n in overrides:
            steps.append((n, [overrides[n]]))
            squeezed = normalized = False
        else:
            steps.append(step(n, res, squeezed, normalized))
            squeezed = n in _SQUEEZING or (squeezed and n in _PRESERVING)
            kept = normalized and (n in _SQUEEZING or n in _PRESERVING)
            normalized = (n in _NORMALIZING or kept) and not _odd_space(n, res)
    return CleaningProfile(name, steps, res)


def serving_profile(res: CleaningResources, keep_words=()) -> CleaningProfile:
    return profile("serving", res, keep_words)


def training_profile(res: CleaningResources, keep_words=()) -> CleaningProfile:
    return profile("training", res, keep_words)


def rule_hits(df: DataFrame, input_col: str, res: CleaningResources) -> DataFrame:
    """Per row, the dictionary rules that the serving profile finds at work in ``input_col``.

    Returns one column ``hits``: an array of distinct (rule_set, rule_no), where rule_no counts the usable rules
    of a set from 0 by priority. Each rule meets the text as earlier steps and rules left it. Null text gives no hits.
    """
    traced = {
        "emoticons_to_emoji": (EMOTICON, rewrite.substring_hits),
        "expand_phrases": (PHRASE_ABBR, rewrite.phrase_hits),
        "expand_abbreviations": (TOKEN_ABBR, rewrite.token_hits),
    }
    out, found = df.select(F.col(input_col).alias("text")), []
    for i, (name, stages) in enumerate(serving_profile(res).steps):
        if name in traced:
            rule_set, hits = traced[name]
            pairs = F.transform(hits(F.col("text"), res.rule_list(rule_set)), lambda n: F.struct(F.lit(rule_set).alias("rule_set"), n.alias("rule_no")))
            found.append(f"hits_{i}")
            out = out.withColumn(found[-1], F.coalesce(pairs, F.array().cast("array<struct<rule_set:string,rule_no:int>>")))
        for fn in stages:
            out = out.withColumn("text", fn(F.col("text")))
    return out.select(F.array_distinct(F.concat(*found)).alias("hits"))


def apply_step(df: DataFrame, name: str, res: CleaningResources, input_col: str, output_col: str) -> DataFrame:
    """Apply one named step as its own projection."""
    _, stages = step(name, res)
    out = df.withColumn(output_col, F.col(input_col))
    for fn in stages:
        out = out.withColumn(output_col, fn(F.col(output_col)))
    return out
