"""Dictionary-driven rewrites compiled into Spark expressions.

Dictionaries are small, fixed tables (hundreds of entries). They are collected
once, after a size check, and compiled into literal expressions, so the rewrite
itself is a narrow per-row expression with no join and no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import normalize_ws, once, only_if, squeeze_spaces, tokens, words_of

# Up to this many rules become nested ``replace`` calls.
_NESTED_LIMIT = 64
# Rules with longer keys are always looked for.
_INDEXED_KEY = 48


def ordered_replace(c: Column, rules: Sequence[tuple[str, str]], pad_value: bool = True) -> Column:
    """Apply literal substring rules one after another.

    Each rule replaces every non-overlapping occurrence (left to right) of its
    key by ``' ' + value + ' '`` (or ``value`` when ``pad_value`` is false).
    Later rules see the output of earlier ones.
    """
    pairs = [(k, (" " + v + " ") if pad_value else v) for k, v in rules if k]
    if len(pairs) <= _NESTED_LIMIT:
        for k, v in pairs:
            c = F.replace(c, F.lit(k), F.lit(v))
        return c
    return _replace_those_that_fire(c, pairs)


def rules_made_possible(pairs: Sequence[tuple[str, str]]) -> list[int]:
    """Per rule, as a bit set, itself and all later rules whose key may stand in a text only because the rule was applied.

    A key that is new must take in something of what the value has and the rule's own key had not: it
    lies in the value, reaches into it from either side, or encloses it.
    """
    whole, ending, beginning, around = ({} for _ in range(4))
    long = 0
    for i, (key, _) in enumerate(pairs):
        n, bit = len(key), 1 << i
        if n > _INDEXED_KEY:
            long |= bit
            continue
        whole[key] = whole.get(key, 0) | bit
        for a in range(1, n):
            ending[key[a:]] = ending.get(key[a:], 0) | bit
            beginning[key[:a]] = beginning.get(key[:a], 0) | bit
            for b in range(a, n):
                around[key[a:b]] = around.get(key[a:b], 0) | bit
    possible = [0] * len(pairs)
    for i in reversed(range(len(pairs))):
        key, value = pairs[i]
        n, left = len(value), 0
        while left < min(len(key), n) and key[left] == value[left]:
            left += 1
        right = 0
        while right < min(len(key), n) - left and key[-1 - right] == value[-1 - right]:
            right += 1
        new = long | around.get(value, 0)
        for b in range(left + 1, n + 1):
            new |= ending.get(value[:b], 0) if b < _INDEXED_KEY else 0
            for a in range(max(0, b - _INDEXED_KEY), min(b, n - right)):
                new |= whole.get(value[a:b], 0)
        for a in range(max(0, n - _INDEXED_KEY), n - right):
            new |= beginning.get(value[a:], 0)
        new >>= i + 1
        reached, at = 1 << i, i + 1
        while new:
            skip = (new & -new).bit_length() - 1
            reached |= possible[at + skip]
            new >>= skip + 1
            at += skip + 1
        possible[i] = reached
    return possible


def _replace_those_that_fire(c: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """:func:`ordered_replace` for long lists: one search finds the keys in a text, and only rules that can fire are applied."""
    possible = rules_made_possible(pairs)
    by_key: dict[str, int] = {}
    for (key, _), rules in zip(pairs, possible):
        by_key[key] = by_key.get(key, 0) | rules
    # The search gives the longest key at each place; shorter ones there are its beginnings. Keys share
    # slots by checksum: a rule too many only looks for a key that isn't there.
    slots = [0] * (2 * len(by_key))
    for key in by_key:
        slots[crc32(key.encode()) % len(slots)] |= reduce(or_, (by_key.get(key[:n], 0) for n in range(1, len(key) + 1)))
    listed = [[i for i in range(rules.bit_length()) if rules >> i & 1] for rules in slots]
    constant = lambda values, schema: F.from_json(F.lit(json.dumps(values)), schema)
    table, rules = constant(listed, "array<array<int>>"), constant([{"k": k, "v": v} for k, v in pairs], "array<struct<k:string,v:string>>")
    search = F.lit("(?=(" + _trie_regex(list(by_key), whole_tokens=False) + "))")

    def run(text: Column) -> Column:
        found = F.array_distinct(F.regexp_extract_all(text, search, 1))
        firing = F.flatten(F.transform(found, lambda key: F.get(table, (F.crc32(key.cast("binary")) % len(slots)).cast("int"))))
        return F.aggregate(F.array_sort(F.array_distinct(firing)), text, lambda now, i: F.replace(now, F.get(rules, i)["k"], F.get(rules, i)["v"]))

    return once(c, run)


def rewrite_with_rules(c: Column, rules: Sequence[tuple[str, str]], squeezed: bool = False, only_spaces: bool = False) -> Column:
    """Ordered substring rewrite into space-padded values, then squeeze spaces.

    ``only_spaces`` says that neither the text nor a value holds whitespace other than spaces.
    """
    keys = [k for k, _ in rules if k]
    return only_if(c, keys, lambda x: squeeze_spaces(ordered_replace(x, rules), only_spaces), squeezed and len(keys) <= _NESTED_LIMIT)


def expand_phrases(c: Column, rules: Sequence[tuple[str, str]], squeezed: bool = False, only_spaces: bool = False) -> Column:
    """Replace space-delimited phrases in order; the text is padded by one space
    at each end, so adjacent equal phrases share a space (x x x -> y x y)."""
    pairs = [(" " + k + " ", " " + v + " ") for k, v in rules if k]
    keys = [k for k, _ in rules if k]

    def op(x: Column) -> Column:
        padded = F.concat(F.lit(" "), x, F.lit(" "))
        return squeeze_spaces(ordered_replace(padded, pairs, pad_value=False), only_spaces)

    return only_if(c, keys, op, squeezed and len(keys) <= _NESTED_LIMIT)


def resolve_token_rules(rules: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Final word for every token that some rule rewrites.

    A token w visits every rule once in order; whenever a key equals the current
    w, w becomes that rule's value. The result depends only on the starting
    token, so it is resolved once per distinct key.
    """
    rules = [(k, v) for k, v in rules if k]
    out: dict[str, str] = {}
    for start in {k for k, _ in rules}:
        w = start
        for k, v in rules:
            if k == w:
                w = v
        if w != start:
            out[start] = w
    return out


def expand_abbreviations(c: Column, rules: Sequence[tuple[str, str]], normalized: bool = False, only_spaces: bool = False) -> Column:
    """Whole-token lookup through the ordered token rules (chains resolved)."""
    resolved = resolve_token_rules(rules)
    if not resolved:
        return squeeze_spaces(normalize_ws(c))
    keys = sorted(resolved)
    lookup = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(resolved[k]))])
    mapped = F.transform(words_of(c, normalized), lambda t: F.coalesce(F.try_element_at(lookup, t), t))
    return squeeze_spaces(F.array_join(mapped, " "), only_spaces)


def substring_hits(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Numbers of the rules (from 0) whose key the text holds when their turn comes in :func:`rewrite_with_rules`."""
    return _replace_hits(c, [(k, f" {v} ") for k, v in rules])


def phrase_hits(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The same for :func:`expand_phrases`."""
    return _replace_hits(F.concat(F.lit(" "), c, F.lit(" ")), [(f" {k} ", f" {v} ") for k, v in rules])


def _replace_hits(c: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    none = F.array().cast("array<int>")
    if not pairs:
        return none
    rules = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("k"), F.lit(v).alias("v")) for i, (k, v) in enumerate(pairs)])

    def turn(state: Column, rule: Column) -> Column:
        text, hits = state["text"], state["hits"]
        after = F.struct(F.replace(text, rule["k"], rule["v"]).alias("text"), F.concat(hits, F.array(rule["i"])).alias("hits"))
        return F.when(F.contains(text, rule["k"]), after).otherwise(state)

    return F.aggregate(rules, F.struct(c.alias("text"), none.alias("hits")), turn, lambda state: state["hits"])


def token_hits(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The same for :func:`expand_abbreviations`: which rules meet a token depends on the starting token only."""
    met: dict[str, list[int]] = {}
    for start in {k for k, _ in rules}:
        word, met[start] = start, []
        for i, (k, v) in enumerate(rules):
            if k == word:
                word = v
                met[start].append(i)
    if not met:
        return F.array().cast("array<int>")
    lookup = F.create_map(*[x for k in sorted(met) for x in (F.lit(k), F.array(*map(F.lit, met[k])))])
    known = F.filter(F.array_distinct(tokens(c)), lambda t: t.isin(*met))
    return F.flatten(F.transform(known, lambda t: F.try_element_at(lookup, t)))


def _trie_regex(entries: Sequence[str], whole_tokens: bool = True) -> str:
    """Regex matching the longest of ``entries``, by default only between token boundaries.

    Entries are factored into a character trie; at every node the pattern tries
    to extend first and only then ends (when the node closes an entry and the
    next character is a space or the end), which yields the longest match.
    """
    trie: dict = {}
    END = ""
    for e in entries:
        node = trie
        for ch in e:
            node = node.setdefault(ch, {})
        node[END] = True

    def build(node: dict) -> str:
        alts = [re.escape(ch) + build(child) for ch, child in sorted(node.items()) if ch != END]
        if node.get(END):
            alts.append(r"(?![^ ])" if whole_tokens else "")
        if len(alts) == 1:
            return alts[0]
        return "(?:" + "|".join(alts) + ")"

    return (r"(?<![^ ])" if whole_tokens else "") + build(trie)


def compile_lexicon(entries: Sequence[str]) -> str | None:
    """Distinct multi-syllable entries (syllables joined by one space) as one
    token-aligned longest-match regex, or None when there is nothing to match."""
    cleaned = sorted({" ".join(e.split()) for e in entries if e is not None and len(e.split()) >= 2})
    if not cleaned:
        return None
    return _trie_regex(cleaned)


# Marks placed around matches before splitting. Unicode noncharacters; a text
# that already holds one takes the slower exact path instead.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"


def segment_stages(lexicon_regex: str | None, normalized: bool = False) -> list:
    """Segmentation as consecutive Column -> Column stages.

    Join the syllables of lexicon words with '_', greedy longest match from the
    left over whitespace tokens; output tokens are joined by one space. One
    regex pass wraps every match in marks; splitting at the opening mark (a
    single character, so no pattern is compiled per row) gives pieces that each
    start with a match, whose spaces become underscores. Linear in the text
    length. ``normalized`` says the input already has single spaces only.
    """
    first = [] if normalized else [normalize_ws]
    if lexicon_regex is None:
        return first or [lambda c: c]
    pattern = F.lit(lexicon_regex)

    def glue(piece: Column) -> Column:
        head = F.substring_index(piece, _CLOSE, 1)
        tail = F.substring_index(piece, _CLOSE, -1)
        return F.concat(F.replace(head, F.lit(" "), F.lit("_")), tail)

    def glue_all(pieces: Column) -> Column:
        rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))
        return F.concat(F.element_at(pieces, 1), F.array_join(F.transform(rest, glue), ""))

    def assemble(marked: Column) -> Column:
        return F.when(~F.contains(marked, F.lit(_OPEN)), marked).otherwise(once(F.split(marked, _OPEN, -1), glue_all))

    def segment(x: Column) -> Column:
        clean = ~F.contains(x, F.lit(_OPEN)) & ~F.contains(x, F.lit(_CLOSE))
        marked = F.regexp_replace(x, pattern, _OPEN + "$0" + _CLOSE)
        return F.when(clean, once(marked, assemble)).otherwise(_segment_exact(x, lexicon_regex))

    return first + [lambda c: once(c, segment)]


def _segment_exact(text: Column, lexicon_regex: str) -> Column:
    """Marker-free form (for texts holding the marks): split on the pattern."""
    matches = F.regexp_extract_all(text, F.lit(lexicon_regex), 0)
    pieces = F.split(text, lexicon_regex, -1)
    glued = F.zip_with(
        matches,
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1))),
        lambda x, y: F.concat(F.replace(x, F.lit(" "), F.lit("_")), F.coalesce(y, F.lit(""))),
    )
    return F.when(F.size(matches) == 0, text).otherwise(F.concat(F.element_at(pieces, 1), F.array_join(glued, "")))


def segment_words(c: Column, lexicon_regex: str | None) -> Column:
    """Single-expression form of :func:`segment_stages` (for one-off use)."""
    for stage in segment_stages(lexicon_regex):
        c = stage(c)
    return c
