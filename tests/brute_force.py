"""Plain-Python statements of the text rules, written from their definitions,
used to check the Spark expressions row by row."""

from __future__ import annotations

import re
import unicodedata

EXTRA_DIGITS = set("¹²³⁰⁴⁵⁶⁷⁸⁹₀₁₂₃₄₅₆₇₈₉①②③④⑤⑥⑦⑧⑨")
SYMBOLS = set("~!@#$%^&*()_+{}|:\"<>?`-=[];\\/.,“”´")


def squeeze(t):
    return re.sub(" {2,}", " ", t).strip()


def boilerplate(t):
    for p in ("Chất lượng sản phẩm:", "Tính năng nổi bật:"):
        t = t.replace(p, "")
    return t.strip()


def stop_words(t, words):
    return " ".join(w for w in t.split() if w not in words)


def ordered(t, rules):
    for k, v in rules:
        t = t.replace(k, " " + v + " ")
    return squeeze(t)


def urls(t):
    return squeeze(re.sub(r"(?:https?://|www\.)\S+", " ", t))


def emails(t):
    segs = t.split("@")
    out = []
    i = 0
    while i < len(segs):
        a = segs[i]
        if a and i + 1 < len(segs):
            b = segs[i + 1]
            if any(b[j] == "." for j in range(1, len(b) - 1)):
                out.append(" ")
                i += 2
                if i < len(segs):
                    out.append("@")
                continue
        out.append(a)
        if i + 1 < len(segs):
            out.append("@")
        i += 1
    return squeeze("".join(out))


def tags(t):
    return squeeze(re.sub(r"(?:[@#]|://)\S+", " ", t))


def is_digit(c):
    return unicodedata.category(c) == "Nd" or c in EXTRA_DIGITS


def digit_tokens(t):
    return " ".join(w for w in t.split() if not any(is_digit(c) for c in w))


def sentence_punct(t):
    return squeeze(re.sub(r"[.,?!]", " ", t))


def laughter(t):
    cur = t
    for tok in t.split():
        if any(m in tok for m in ("kk", "kaka", "kiki", "haha", "hihi")):
            cur = cur.replace(tok, " ha ha ")
    return squeeze(cur)


def phrases(t, rules):
    t = " " + t + " "
    for k, v in rules:
        t = t.replace(" " + k + " ", " " + v + " ")
    return squeeze(t)


def is_emoji(c):
    o = ord(c)
    return (
        0x1F000 <= o <= 0x1FAFF
        or 0x2600 <= o <= 0x27BF
        or o in (0x231A, 0x231B, 0x2B50, 0x2B55, 0xFE0F, 0x200D, 0x20E3)
        or 0x23E9 <= o <= 0x23FA
        or 0x2B05 <= o <= 0x2B07
    )


def emoji(t):
    out, prev = [], False
    for c in t:
        e = is_emoji(c)
        if e and not prev:
            out.append(" ")
        elif not e:
            out.append(c)
        prev = e
    return squeeze("".join(out))


def is_word(c):
    return unicodedata.category(c)[0] in "LN" or c == "_"


def repeats(t):
    out = []
    for c in t:
        if out and c == out[-1] and is_word(c):
            continue
        out.append(c)
    return squeeze("".join(out))


def symbols(t):
    t = re.sub(r"\d+", " ", t)
    return squeeze("".join(" " if c in SYMBOLS else c for c in t))


def abbreviations(t, rules):
    words = []
    for w in t.split():
        for k, v in rules:
            if k == w:
                w = v
        words.append(w)
    return squeeze(" ".join(words))


def segment(t, lexicon):
    entries = {tuple(e.split()) for e in lexicon if len(e.split()) >= 2}
    longest = max((len(e) for e in entries), default=0)
    toks = t.split()
    out, i = [], 0
    while i < len(toks):
        for n in range(min(longest, len(toks) - i), 1, -1):
            if tuple(toks[i : i + n]) in entries:
                out.append("_".join(toks[i : i + n]))
                i += n
                break
        else:
            out.append(toks[i])
            i += 1
    return " ".join(out)


def core(t, r):
    t = ordered(t, r["emoticon"])
    t = urls(t)
    t = emails(t)
    t = tags(t)
    t = digit_tokens(t)
    t = sentence_punct(t)
    t = laughter(t)
    t = phrases(t, r["phrase_abbr"])
    t = ordered(t, r["emoticon"])
    t = emoji(t)
    t = repeats(t)
    t = symbols(t)
    return abbreviations(t, r["token_abbr"])


def serving(t, r, space_words, lexicon):
    t = boilerplate(t)
    t = stop_words(t, space_words)
    t = t.lower()
    return segment(core(t, r), lexicon)


def training(t, r, underscore_words, lexicon):
    t = core(t.lower(), r)
    return stop_words(segment(t, lexicon), underscore_words)
