"""Single-step text rules as Spark Column expressions.

Every function takes a string Column and returns a string Column; null in gives
null out. All work happens in JVM-side string and regex expressions (no Python
UDFs), so a chain of steps runs inside one narrow stage with no shuffle.

Whitespace means what ``str.split()`` splits on: Unicode White_Space plus the
information separators U+001C-U+001F.

``squeezed`` says that a rule's input has single inner spaces and no whitespace at
its ends, ``normalized`` that it holds no other whitespace either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments (Java syntax). (?U) makes \s, \w and friends Unicode-aware.
WS = r"[\s\x1c-\x1f]"
NOT_WS = r"[^\s\x1c-\x1f]"
TOKEN = r"(?U)" + NOT_WS + "+"
_WS_RUN = r"(?U)" + WS + "+"
# Leading whitespace, or trailing whitespace that starts a final run (the
# lookbehind keeps the scan linear on long whitespace runs).
_STRIP = r"(?U)\A" + WS + r"++|(?<!" + WS + r")" + WS + r"++\z"
# The characters in WS, which texts are checked for at their ends before any search.
_WS_CHARS = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

# Characters counted as digits when dropping tokens: decimal digits of any
# script, superscripts ¹²³⁰⁴⁵⁶⁷⁸⁹, subscripts ₀-₉ and circled ①-⑨.
DIGIT_CLASS = r"[\p{Nd}¹²³⁰⁴-⁹₀-₉①-⑨]"

# Emoji code points removed by remove_emoji: U+1F000-U+1FAFF, U+2600-U+27BF,
# U+231A, U+231B, U+23E9-U+23FA, U+2B05-U+2B07, U+2B50, U+2B55 and the joiners
# U+FE0F, U+200D, U+20E3.
EMOJI_RUN = (
    r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{231A}\x{231B}\x{23E9}-\x{23FA}"
    r"\x{2B05}-\x{2B07}\x{2B50}\x{2B55}\x{FE0F}\x{200D}\x{20E3}]+"
)

# Web links: http://, https:// or www. up to the next whitespace.
URL = r"(?U)(?:https?://|www\.)" + NOT_WS + "+"
# An '@'-delimited segment, '@', and a following segment holding an inner dot.
# Matches start only at a segment start, which keeps the scan linear.
MAIL = r"(?<![^@])[^@]++@[^@]+\.[^@]+"
# Token-scoped variant: one whitespace token holding '@' and a later inner dot.
MAIL_TOKEN = r"(?U)(?<![^\s@])[^\s@]++@[^\s@]+\.[^\s@]+"
# Mentions, hashtags and '://' fragments up to the next whitespace.
TAG = r"(?U)(?:[@#]|://)" + NOT_WS + "+"
# Runs of one repeated word character (letters, digits of any script, '_').
REPEAT = r"([\p{L}\p{N}_])\1+"
# Digit runs and ASCII punctuation except the apostrophe, plus “ ” ´.
SYMBOL = r"[\p{Nd}\x21-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E“”´]+"
# Every character that is a digit, symbol, emoji or whitespace other than a space is among these; letters of most
# Latin alphabets are not. Java looks up single characters in one step, but tries ranges and classes in turn.
_UNUSUAL = "[" + "".join(rf"\x{i:02X}" for i in (*range(0x20), *range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0xC0))) + r"\x{660}-\x{1DFF}\x{1F00}-\x{10FFFF}]"
# Markers that make a whitespace token a laughter token.
LAUGH_MARKERS = ("kk", "kaka", "kiki", "haha", "hihi")
_LAUGH = "|".join(LAUGH_MARKERS)
# The two review-form headings removed by strip_boilerplate, in order.
BOILERPLATE = ("Chất lượng sản phẩm:", "Tính năng nổi bật:")
# The sentiment keyword ("good").
SENTIMENT_KEYWORD = "tốt"


def once(c: Column, fn) -> Column:
    """``fn(c)`` with ``c`` referenced a single time, however often ``fn`` uses it.

    Catalyst substitutes a column's defining expression for every reference
    when it pushes a filter below a projection. A chain of steps that each used
    their input several times would grow exponentially under that substitution;
    binding the input to a lambda variable keeps it linear.
    """
    return F.element_at(F.transform(F.array(c), fn), 1)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace."""
    # Most texts have at most spaces there, which go without a pattern.
    def strip(x: Column) -> Column:
        spaces = F.lit(_WS_CHARS)
        padded = F.contains(spaces, F.substring(x, 1, 1)) | F.contains(spaces, F.substring(x, -1, 1))
        return F.when(padded, F.regexp_replace(x, _STRIP, "")).otherwise(x)

    return once(F.trim(c), strip)


def squeeze_spaces(c: Column, only_spaces: bool = False) -> Column:
    """Runs of U+0020 become one space, then whitespace is stripped at both ends.

    Inner tabs and newlines stay. Idempotent. Texts without such runs are not searched by a pattern.
    ``only_spaces`` says that the text holds no other whitespace, which then isn't looked for.
    """
    single = once(c, lambda x: F.when(F.contains(x, F.lit("  ")), F.regexp_replace(x, " {2,}", " ")).otherwise(x))
    return F.trim(single) if only_spaces else strip_ws(single)


def normalize_ws(c: Column) -> Column:
    """Whitespace runs become one space, ends trimmed: split-then-join form."""
    return F.trim(F.regexp_replace(c, _WS_RUN, " "))


def tokens(c: Column) -> Column:
    """Whitespace-separated tokens as an array; '' gives []."""
    return F.regexp_extract_all(c, F.lit(TOKEN), 0)


def words_of(c: Column, normalized: bool) -> Column:
    """:func:`tokens`, by a plain split where the text has single inner spaces and no other whitespace; '' then gives ['']."""
    return F.split(c, " ") if normalized else tokens(c)


def strip_boilerplate(c: Column, phrases=BOILERPLATE) -> Column:
    """Delete each fixed heading, in order, then strip whitespace (no squeeze)."""
    for phrase in phrases:
        c = F.replace(c, F.lit(phrase), F.lit(""))
    return strip_ws(c)


def remove_stop_words(c: Column, words, normalized: bool = False) -> Column:
    """Drop tokens exactly equal to a stop word; join the rest with one space.

    ``words`` is a Python collection (compiled into a hash set by Catalyst).
    """
    words = sorted(set(words))
    found = words_of(c, normalized)
    return F.array_join(F.filter(found, lambda t: ~t.isin(words)) if words else found, " ")


def lowercase(c: Column) -> Column:
    return F.lower(c)


def contains_any(c: Column, needles) -> Column:
    """True when any literal needle occurs in the text (byte search, no regex)."""
    cond = None
    for n in needles:
        hit = F.contains(c, F.lit(n))
        cond = hit if cond is None else (cond | hit)
    return cond if cond is not None else F.lit(False)


def only_if_match(c: Column, pattern: str, op, squeezed: bool, letters: bool = False) -> Column:
    """``op``, skipped when ``pattern`` finds nothing (one find pass instead of
    a replace and a squeeze). Only for input already squeezed, as below.

    Unless ``letters`` says that the pattern can match plain letters, texts of
    letters and spaces alone skip that pass too, after a cheaper one.
    """
    if not squeezed:
        return op(c)
    found = lambda x: x.rlike(pattern) if letters else x.rlike(_UNUSUAL) & x.rlike(pattern)
    return once(c, lambda x: F.when(found(x), op(x)).otherwise(x))


def only_if(c: Column, needles, op, squeezed: bool) -> Column:
    """``op``, skipped when none of the literal needles it needs is present.

    Only for input already squeezed: the skipped rule could not change such a
    text, and squeezing it again is a no-op.
    """
    if not squeezed:
        return op(c)
    return once(c, lambda x: F.when(contains_any(x, needles), op(x)).otherwise(x))


def remove_urls(c: Column, squeezed: bool = False, normalized: bool = False) -> Column:
    return only_if(c, ("http://", "https://", "www."), lambda x: squeeze_spaces(F.regexp_replace(x, URL, " "), normalized), squeezed)


def remove_emails(c: Column, squeezed: bool = False, scope: str = "segment", normalized: bool = False) -> Column:
    """Blank address-like spans. ``scope='segment'`` (default) blanks whole
    '@'-delimited segments, spaces included, which usually erases most of the
    comment; ``scope='token'`` blanks only the whitespace token of the address."""
    pattern = {"segment": MAIL, "token": MAIL_TOKEN}[scope]
    return only_if(c, ("@",), lambda x: squeeze_spaces(F.regexp_replace(x, pattern, " "), normalized), squeezed)


def remove_tags(c: Column, squeezed: bool = False, normalized: bool = False) -> Column:
    return only_if(c, ("@", "#", "://"), lambda x: squeeze_spaces(F.regexp_replace(x, TAG, " "), normalized), squeezed)


def drop_digit_tokens(c: Column, squeezed: bool = False, normalized: bool = False) -> Column:
    """Drop whitespace tokens holding any digit; join the rest with one space."""
    if normalized:
        spaced_token = "(?<![^ ])[^ ]*" + DIGIT_CLASS + "[^ ]*"
        return only_if_match(c, DIGIT_CLASS, lambda x: squeeze_spaces(F.regexp_replace(x, spaced_token, ""), normalized), squeezed)
    digit_token = r"(?U)(?<!" + NOT_WS + r")" + NOT_WS + "*" + DIGIT_CLASS + NOT_WS + "*"
    # A squeezed text without digits changes only if it holds whitespace other
    # than single spaces (which joining turns into spaces).
    changes = r"(?U)" + DIGIT_CLASS + r"|[^\S ]|[\x1c-\x1f]"
    return only_if_match(c, changes, lambda x: normalize_ws(F.regexp_replace(x, digit_token, "")), squeezed)


def strip_sentence_punct(c: Column, squeezed: bool = False, normalized: bool = False) -> Column:
    return only_if(c, (".", ",", "?", "!"), lambda x: squeeze_spaces(F.regexp_replace(x, r"[.,?!]", " "), normalized), squeezed)


def normalize_laughter(c: Column, squeezed: bool = False, exact: bool = True, normalized: bool = False) -> Column:
    """Laughter tokens become 'ha ha'.

    ``exact=True`` (default): each original token holding a marker is replaced,
    as a substring of the running text, by ' ha ha ' (tokens in order, repeats
    included), so 'kk kkk' gives 'ha ha ha ha k'. ``exact=False`` replaces each
    such token once, as a token: 'kk kkk' gives 'ha ha ha ha'.
    """
    def op(x: Column) -> Column:
        if exact:
            laugh_tokens = F.filter(words_of(x, normalized), lambda t: t.rlike(_LAUGH))
            replaced = F.aggregate(laugh_tokens, x, lambda acc, t: F.replace(acc, t, F.lit(" ha ha ")))
        else:
            token = r"(?U)(?<!" + NOT_WS + r")" + NOT_WS + r"*?(?:" + _LAUGH + r")" + NOT_WS + "*"
            replaced = F.regexp_replace(x, token, " ha ha ")
        return squeeze_spaces(replaced, normalized)

    if exact and not squeezed:
        return once(c, op)
    return only_if(c, LAUGH_MARKERS, op, squeezed)


def remove_emoji(c: Column, squeezed: bool = False, normalized: bool = False) -> Column:
    return only_if_match(c, EMOJI_RUN, lambda x: squeeze_spaces(F.regexp_replace(x, EMOJI_RUN, " "), normalized), squeezed)


def collapse_repeats(c: Column, squeezed: bool = False, normalized: bool = False) -> Column:
    return only_if_match(c, REPEAT, lambda x: squeeze_spaces(F.regexp_replace(x, REPEAT, "$1"), normalized), squeezed, letters=True)


def strip_symbols(c: Column, squeezed: bool = False, normalized: bool = False) -> Column:
    return only_if_match(c, SYMBOL, lambda x: squeeze_spaces(F.regexp_replace(x, SYMBOL, " "), normalized), squeezed)


def keyword_flag(c: Column, keyword: str = SENTIMENT_KEYWORD) -> Column:
    """1 when the text contains the keyword anywhere, else 0; null stays null."""
    return F.contains(c, F.lit(keyword)).cast("int")


def flag_repeated_char(c: Column) -> Column:
    return squeeze_spaces(c).rlike(r"(?s)(.)\1")


def flag_has_space(c: Column) -> Column:
    return F.instr(c, " ") > 0


def flag_non_alpha(c: Column) -> Column:
    return c.rlike(r"[^\p{L}]")
