"""Secrets in texts: keyword automaton, anchored patterns near its hits, checksums.

One pass of an Aho-Corasick automaton finds the places where a secret can start;
patterns are matched only there. Token formats that carry a checksum are
reported only if it is right. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
# In the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "checked")

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{32,}")
# Prefix, 30 random letters or digits, and their CRC-32 in six base-62 digits.
_CHECKED = re.compile(rb"(ghp|gho|ghu|ghs|ghr|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_digits(body: bytes) -> bytes:
    """The six base-62 digits of a token body's CRC-32."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits.encode()


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _match(kind: str, data: bytes, start: int) -> tuple[int, bool] | None:
    """End of the pattern's match at ``start``, and whether it counts; None: no match there."""
    if kind == "assign":
        return (m.end(), len(m[2]) >= 8) if (m := _ASSIGN.match(data, start)) else None
    if kind == "access":
        return (m.end(), len(m[0]) >= 16) if (m := _ACCESS.match(data, start)) else None
    return (m.end(), m[3] == checksum_digits(m[2])) if (m := _CHECKED.match(data, start)) else None


def scan_text(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind as in ``KINDS``.

    Matches of a kind are leftmost and don't overlap; a match that fails its
    length or checksum still uses up its characters.
    """
    data = text.encode("utf-8", "surrogatepass")
    found = [("hex", m.start(), m.end()) for m in _HEX.finditer(data)]
    hits: dict[str, list[int]] = {}
    # Latin-1 keeps one character for each byte, so positions agree.
    for last, (kind, length) in _automaton().iter(data.lower().decode("latin-1")):
        hits.setdefault(kind, []).append(last + 1 - length)
    for kind, starts in hits.items():
        free = 0
        for start in sorted(starts):
            if start >= free and (m := _match(kind, data, start)):
                free = m[0]
                if m[1]:
                    found.append((kind, start, m[0]))
    if len(data) != len(text) and found:
        marks = sorted({p for _, s, e in found for p in (s, e)})
        points, at, count = {}, 0, 0
        for p in marks:
            count += len(data[at:p].decode("utf-8", "surrogatepass"))
            points[p], at = count, p
        found = [(kind, points[s], points[e]) for kind, s, e in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _find(texts: pa.Array) -> pa.Array:
    spans = [[{"kind": k, "start": s, "end": e} for k, s, e in scan_text(t.as_py() or "")] for t in texts]
    return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def secret_spans(text: Column | str) -> Column:
    """Column: spans of all secrets in a text; null and empty texts have none."""
    return F.arrow_udf(_find, SPANS_TYPE)(text)


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping secrets become one mark."""
    kept, at = [], 0
    for _, start, end in scan_text(text):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def _redact(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else redact(t) for t in (x.as_py() for x in texts)], pa.string())


def redact_secrets(text: Column | str) -> Column:
    """Column: the text without its secrets; null stays null."""
    return F.arrow_udf(_redact, "string")(text)
