import math
import random
import re
import textwrap
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from reviewlens.llm.licences import find_licences, known_licences
from reviewlens.llm.quality_rules import apply_quality_rules, rule_measures
from reviewlens.llm.url_filter import ORDERS, fit_url_model, judge_urls

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    r = random.Random(9)
    texts = [None, "", " \n ", "a", "a b c", "a b c d", "a a a a", "x y z x y z", "é #1 & <b>\n\na\r\na\r\n a", "a\x0bb\u00a0c\x1fd"]
    texts += ["".join(r.choice(["a", "b", "Cé", "😀"]) + r.choice([" ", "  ", "\n", "\t"]) for _ in range(r.randrange(90))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, m string")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    for row in rule_measures(docs).collect():
        assert tuple(row[n] for n in names) == measures(texts[row.doc_id]), repr(texts[row.doc_id])
        assert row.m == "z"


def test_limits_follow_the_group(spark):
    r = random.Random(3)
    text = lambda letters, size: " ".join("".join(r.choices(letters, k=max(1, round(r.gauss(size, 1))))) for _ in range(200))
    rows = [(i, text("abcdefgh", 5), "en", "s") for i in range(200)] + [(i + 200, text("ijklmnop", 12), "de", None) for i in range(200)]
    rows += [(900, text("abcdefgh", 12), "en", "s"), (901, text("ijklmnop", 5), "de", None), (902, text("abcdefgh", 5), "en", "rare"), (903, None, None, None), (904, "a b " * 100, "en", "s")]
    judged = {x.doc_id: (x.base_failed, x.kept) for x in apply_quality_rules(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert len(judged) == len(rows)
    assert all(judged[i] == (False, True) for i in [*range(400), 902])
    assert judged[900] == judged[901] == (False, False) and judged[903] == judged[904] == (True, False)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, lang string, source string")
    assert apply_quality_rules(docs).count() == 0
    assert find_licences(docs, spark.createDataFrame([("x", "y")], "name string, text string")).count() == 0
    assert judge_urls(spark.createDataFrame([], "url string"), {"a/": "allow"}).count() == 0


def test_quality_rules_keep_columns_of_any_name(spark):
    names = ["group_language", "group_source", "middle_word_length", "spread_symbol_share", "limits", "docs", "n", "kept", "a.b"]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", "s", *names) for i in range(3)] * 2
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    judged = apply_quality_rules(docs).collect()
    assert len(judged) == 6 and all(r.kept is True and [r[c] for c in names if c != "kept"] == [c for c in names if c != "kept"] for r in judged)


def test_url_rules_and_likeness(spark):
    r = random.Random(2)
    name = lambda letters: "".join(r.choices(letters, k=7))
    rules = {"net/": "block", "good.net/en/": "allow", "org/fr/": "allow"}
    fixed = [
        ("HTTP://A.Good.NET/en/x?q=/de", "a.good.net", "/en/x", "good.net/en/", "allow"), ("http://good.net/EN/", "good.net", "/EN/", "net/", "block"),
        ("x://y://b.net/p", "y:", "//b.net/p", None, None), ("http://b.net", "b.net", "", None, None), ("http://b.net?/x", "b.net", "", None, None),
        ("http://b.net/#/x", "b.net", "/", "net/", "block"), ("ahead\nhttp://xnet/", "xnet", "/", None, None), (None, "", "", None, None), ("no scheme", "", "", None, None),
        ("http://é.org/fr/É", "é.org", "/fr/É", "org/fr/", "allow"),
    ]
    urls = [u for u, *_ in fixed] + [f"http://{name('xyzq')}.net/{name('xyzq')}" for _ in range(300)] + [f"http://{name('abcd')}.org/fr/{name('abcd')}" for _ in range(300)]
    unknown = [f"http://{name('xyzq')}.com/{name('xyzq')}" for _ in range(50)] + [f"http://{name('abcd')}.com/{name('abcd')}" for _ in range(50)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + unknown)], "i int, url string, host string")
    rows = sorted(judge_urls(pages, rules).collect())
    for row, (_, host, path, rule, verdict) in zip(rows, fixed):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")
    assert sum(x.verdict == "block" for x in rows[-100:-50]) >= 48 and sum(x.verdict == "allow" for x in rows[-50:]) >= 48


def test_url_scores_equal_counts_by_real_context(spark):
    r = random.Random(6)
    name = lambda letters: "".join(r.choices(letters, k=12))
    rows = [(name("abcdefghijklmnop"), False) for _ in range(3000)] + [(name("ghijklmnopqrstuv"), True) for _ in range(3000)]
    decided = spark.createDataFrame(rows, "url string, allowed boolean")
    counts = defaultdict(Counter)
    for url, allowed in decided.where(F.pmod(F.xxhash64("url"), F.lit(5)) != 0).collect():
        for i, c in enumerate(url):
            for order in range(ORDERS):
                counts[allowed, order, url[max(0, i - order) : i].rjust(order)][c] += 1

    def score(url):
        total = 0
        for i, c in enumerate(url):
            for allowed, sign in ((True, 1), (False, -1)):
                chance = 1 / 64
                for order in range(ORDERS):
                    if seen := counts.get((allowed, order, url[max(0, i - order) : i].rjust(order))):
                        chance = (seen[c] + len(seen) * chance) / (seen.total() + len(seen))
                total += sign * math.log(chance)
        return total / len(url)

    urls = [name("efghijklmnopqrst") for _ in range(200)]
    found = fit_url_model(decided).score(pa.array(urls))
    assert all(math.isclose(a, score(u), abs_tol=1e-6) for a, u in zip(found, urls))


def test_licences_in_any_spelling(spark):
    known = spark.createDataFrame([("L1", "Licensed under the Free License, version 2."), ("L2", "Copyright A\nUse it freely & well."), ("none", "...")], "name string, text string")
    texts = [
        (1, "Copyright (c) 2020 Somebody\nLICENCED under the\n free licence -- version 2"), (2, "Text.\nLicensed under the free license, version 2\nUse it freely and well!"),
        (3, "Licensed under the Free License, version 3."), (4, None), (5, ""), (6, "..."), (2, "Text."),
    ]
    docs = spark.createDataFrame([(i, t, "z") for i, t in texts], "doc_id int, text string, name string")
    found = sorted((r.id, r.licence, tuple(r.notices)) for r in find_licences(docs, known).collect())
    assert found == [(1, "L1", ()), (2, None, ()), (2, None, ("L1", "L2")), (3, None, ()), (4, None, ()), (5, None, ()), (6, None, ())]


def test_whole_licence_texts_in_any_line_width(spark):
    texts = {name: max((t for n, t in known_licences() if n == name), key=len) for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "MIT", "MPL-2.0")}
    rows = []
    for name, text in texts.items():
        owner = "Copyright (c) 2021 The Example Authors\nAll rights reserved.\n\n"
        # Examples of notices after the terms keep their lines.
        terms, end, advice = text.partition("END OF TERMS AND CONDITIONS")
        paragraphs = re.split(r"\n\s*\n", terms)
        wrapped = ["\n\n".join(p if re.match(r"\W*Copyright\W", p) else textwrap.fill(" ".join(p.split()), width) for p in paragraphs) + f"\n\n{end}{advice}" for width in (50, 72)]
        rows += [(name, owner + t) for t in [text, *wrapped]] + [(None, text + "\nOne more term.")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id int, text string")
    found = find_licences(docs, spark.createDataFrame(known_licences(), "name string, text string")).collect()
    assert [r.licence for r in sorted(found)] == [name for name, _ in rows]
