"""Text rules: hand-worked cases and row-by-row checks against plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import rewrite, text
from reviewlens.operators.cleaning import SERVING_STEPS, TRAINING_STEPS, apply_step, serving_profile, training_profile
from reviewlens.sources.dictionaries import CleaningResources
from reviewlens.sources.tables import read_table

from . import brute_force as B
from .helpers import apply_col

CASES = [
    (text.squeeze_spaces, "\n a   b\tc ", "a b\tc"),
    (text.strip_boilerplate, "Chất lượng sản phẩm: ổn Tính năng nổi bật: nhẹ", "ổn  nhẹ"),
    (lambda c: text.remove_stop_words(c, ["tốt", "không", "rất"]), "Tốt tốt tốt! hàng hàng", "Tốt tốt! hàng hàng"),
    (text.lowercase, "ĐẸP", "đẹp"),
    (lambda c: rewrite.rewrite_with_rules(c, [(":)", "🙂"), (":))", "😄")]), "ok:))", "ok 🙂 )"),
    (text.remove_urls, "xem https://a.example/x?y=1 và www.b.example nhé", "xem và nhé"),
    (text.remove_emails, "liên hệ a@b.example nhé", ""),
    (text.remove_emails, "@shop ok. đẹp", "@shop ok. đẹp"),
    (text.remove_tags, "@shop đẹp#sale # ok", "đẹp # ok"),
    (text.drop_digit_tokens, "mua 2 cái 100k m² ok", "mua cái ok"),
    (text.strip_sentence_punct, "ok,đẹp!!", "ok đẹp"),
    (text.normalize_laughter, "kk kkk", "ha ha ha ha k"),
    (text.normalize_laughter, "kk kkk ahihi vui", "ha ha ha ha k ha ha vui"),
    (lambda c: rewrite.expand_phrases(c, [("x", "y")]), "x x x", "y x y"),
    (text.remove_emoji, "đẹp😍quá", "đẹp quá"),
    (text.collapse_repeats, "quááá good!!", "quá god!!"),
    (text.collapse_repeats, "Aa", "Aa"),
    (text.strip_symbols, "a_b [c]\\d 12 it's “e”", "a b c d it's e"),
    (lambda c: rewrite.expand_abbreviations(c, [("k", "ko"), ("ko", "không"), ("kg", "k")]), "k ko kg", "không không k"),
    (lambda c: rewrite.rewrite_with_rules(c, [("😍", "yêu thích")]), "đẹp😍", "đẹp yêu thích"),
    (lambda c: rewrite.segment_words(c, rewrite.compile_lexicon(["a b", "a b c", "b c", "c d"])), "a b c d b c", "a_b_c d b_c"),
    (lambda c: rewrite.segment_words(c, rewrite.compile_lexicon(["b c d", "a b"])), "a b c d", "a_b c d"),
]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_hand_worked_cases(spark, fn, value, expected):
    assert apply_col(spark, fn, [value]) == [expected]


def test_null_in_null_out(spark):
    for fn, _, _ in CASES:
        assert apply_col(spark, fn, [None]) == [None]


def test_flags(spark):
    assert apply_col(spark, text.flag_repeated_char, ["a  b", "a!!", None]) == [False, True, None]
    assert apply_col(spark, text.flag_has_space, ["a\tb", "a b"]) == [False, True]
    assert apply_col(spark, text.flag_non_alpha, ["đẹp", "a b", ""]) == [False, True, False]


def test_tokens_of_empty_text(spark):
    assert apply_col(spark, text.tokens, ["", " a  b "]) == [[], ["a", "b"]]


def test_segment_text_holding_marks(spark):
    # Made-up text that already holds the internal match marks.
    lex = rewrite.compile_lexicon(["a b"])
    assert apply_col(spark, lambda c: rewrite.segment_words(c, lex), ["a b ﷐ a b"]) == ["a_b ﷐ a_b"]


def test_profiles_fixture(spark):
    res = CleaningResources(stop_words={"space": ["tốt", "không", "rất"]}, rules={}, lexicon=[])
    df = spark.createDataFrame(
        [(1, "hàng rất tốt"), (2, "Tốt"), (3, "không tốt."), (4, "tốtttt kkk 10đ"), (5, "N/A"), (6, None)],
        "id int, c string",
    )
    out = serving_profile(res).apply(df, "c", "p").withColumn("s", text.keyword_flag(F.col("p")))
    got = {r["id"]: (r["p"], r["s"]) for r in out.collect()}
    assert got == {1: ("hàng", 0), 2: ("tốt", 1), 3: ("tốt", 1), 4: ("tốt ha ha", 1), 5: ("n a", 0), 6: (None, None)}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = os.path.join(data_root, "odd")
    res = CleaningResources.load(spark, folder)
    rows = read_table(spark, folder, "labelled_comments").select("sample_id", "free_text")
    return folder, res, rows


def _check(spark, rows, col_fn, py_fn):
    got = rows.select("sample_id", "free_text", col_fn(F.col("free_text")).alias("o")).collect()
    bad = [(r["free_text"], r["o"], py_fn(r["free_text"])) for r in got if r["free_text"] is not None and r["o"] != py_fn(r["free_text"])]
    assert not bad, bad[:3]
    assert all(r["o"] is None for r in got if r["free_text"] is None)


def test_steps_match_plain_python_on_odd_rows(spark, odd):
    _, res, rows = odd
    r = {k: res.rule_list(k) for k in ("emoticon", "phrase_abbr", "token_abbr", "emoji_word")}
    lex = rewrite.compile_lexicon(res.lexicon)
    pairs = [
        (text.squeeze_spaces, B.squeeze),
        (text.strip_boilerplate, B.boilerplate),
        (lambda c: text.remove_stop_words(c, res.words("space")), lambda t: B.stop_words(t, set(res.words("space")))),
        (lambda c: rewrite.rewrite_with_rules(c, r["emoticon"]), lambda t: B.ordered(t, r["emoticon"])),
        (lambda c: rewrite.rewrite_with_rules(c, r["emoji_word"]), lambda t: B.ordered(t, r["emoji_word"])),
        (text.remove_urls, B.urls),
        (text.remove_emails, B.emails),
        (text.remove_tags, B.tags),
        (text.drop_digit_tokens, B.digit_tokens),
        (text.strip_sentence_punct, B.sentence_punct),
        (text.normalize_laughter, B.laughter),
        (lambda c: rewrite.expand_phrases(c, r["phrase_abbr"]), lambda t: B.phrases(t, r["phrase_abbr"])),
        (text.remove_emoji, B.emoji),
        (text.collapse_repeats, B.repeats),
        (text.strip_symbols, B.symbols),
        (lambda c: rewrite.expand_abbreviations(c, r["token_abbr"]), lambda t: B.abbreviations(t, r["token_abbr"])),
        (lambda c: rewrite.segment_words(c, lex), lambda t: B.segment(t, res.lexicon)),
    ]
    for col_fn, py_fn in pairs:
        _check(spark, rows, col_fn, py_fn)


def test_profiles_match_plain_python_on_odd_rows(spark, odd):
    _, res, rows = odd
    r = {k: res.rule_list(k) for k in ("emoticon", "phrase_abbr", "token_abbr")}
    space, under = set(res.words("space")), set(res.words("underscore"))
    got = serving_profile(res).apply(rows, "free_text", "s")
    got = training_profile(res).apply(got, "free_text", "t").collect()
    for row in got:
        if row["free_text"] is None:
            assert row["s"] is None and row["t"] is None
            continue
        assert row["s"] == B.serving(row["free_text"], r, space, res.lexicon), row["free_text"]
        assert row["t"] == B.training(row["free_text"], r, under, res.lexicon), row["free_text"]
        assert "  " not in row["s"] and row["s"] == row["s"].strip()
        assert not (set(row["t"].split()) & under)


def test_profiles_on_made_up_edge_rows(spark):
    # Made-up rows with separators, tabs, digits, emoji and symbols in odd places.
    res = CleaningResources(
        stop_words={"space": ["và"], "underscore": ["cảm_ơn"]},
        rules={"token_abbr": [("k", "không")], "emoticon": [(":)", "🙂")], "phrase_abbr": [("ok ok", "ổn")]},
        lexicon=["cảm ơn", "a b"],
    )
    rows = [
        "a\x1cb c", "x\tk y", "  a b\n", "đẹp😍 :) ok ok", "Cảm ơn 2 lần!!!", "a__b c--d", "k\x1fk", "", " ",
        "ha\u00a0ha kk", "@a b@c.d e", "tốttt 100k",
    ]
    r = {k: res.rule_list(k) for k in ("emoticon", "phrase_abbr", "token_abbr")}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    out = training_profile(res).apply(serving_profile(res).apply(df, "t", "s"), "t", "u").collect()
    for row in out:
        t = rows[row["i"]]
        assert row["s"] == B.serving(t, r, {"và"}, res.lexicon), t
        assert row["u"] == B.training(t, r, {"cảm_ơn"}, res.lexicon), t


def test_long_text_cleans_in_bounded_time(spark):
    import time

    res = CleaningResources(stop_words={"space": ["và"]}, rules={}, lexicon=["a b"])
    long_text = ("a b và xin chào bạn " * 20000)[:130000]
    df = spark.createDataFrame([(long_text,)], "c string")
    t = time.time()
    out = serving_profile(res).apply(df, "c", "p").first()["p"]
    assert time.time() - t < 60
    assert out.startswith("a_b xin chào bạn a_b")


def test_options(spark):
    # Made-up address for the test.
    assert apply_col(spark, lambda c: text.remove_emails(c, scope="token"), ["liên hệ a@b.example nhé"]) == ["liên hệ nhé"]
    assert apply_col(spark, lambda c: text.normalize_laughter(c, exact=False), ["kk kkk ahihi vui"]) == [
        "ha ha ha ha ha ha vui"
    ]
    res = CleaningResources(stop_words={"space": ["tốt", "không", "rất"]}, rules={}, lexicon=[])
    df = spark.createDataFrame([(1, "hàng rất tốt")], "id int, c string")
    out = serving_profile(res, keep_words=["tốt"]).apply(df, "c", "p").first()["p"]
    assert out == "hàng tốt"


def test_filter_on_cleaned_text_keeps_plan_small(spark):
    # A filter pushed below the cleaning projections substitutes each step's
    # expression for its input; every step must use its input once.
    res = CleaningResources(
        stop_words={"space": ["và"], "underscore": ["và"]},
        rules={"token_abbr": [("k", "không")], "emoticon": [(":)", "🙂")], "phrase_abbr": [("ok ok", "ổn")]},
        lexicon=["cảm ơn"],
    )
    df = spark.createDataFrame([("k :) ok ok cảm ơn",), (None,)], "c string")
    out = serving_profile(res).apply(df, "c", "p")
    out = training_profile(res).apply(out, "p", "t").where(F.col("t").isNotNull() & (F.length("t") > 0))
    assert len(out._jdf.queryExecution().optimizedPlan().toString()) < 400_000
    assert [r["t"] for r in out.collect()] == ["không ổn cảm_ơn"]


def test_step_override(spark):
    res = CleaningResources(stop_words={"space": []}, rules={}, lexicon=["a b"])
    def upper_join(c):
        return F.upper(F.regexp_replace(c, " ", "-"))

    df = spark.createDataFrame([("a b c",)], "c string")
    out = serving_profile(res).apply(df, "c", "p").first()["p"]
    assert out == "a_b c"
    from reviewlens.operators.cleaning import profile

    out = profile("serving", res, overrides={"segment_words": upper_join}).apply(df, "c", "p").first()["p"]
    assert out == "A-B-C"


def test_expansion_holding_a_tab_is_segmented_like_plain_python(spark):
    # Made-up dictionary whose expansion holds a tab.
    res = CleaningResources(stop_words={}, rules={"token_abbr": [("k", "a\tb")]}, lexicon=["a b"])
    df = spark.createDataFrame([("k c",)], "c string")
    out = serving_profile(res).apply(df, "c", "p").first()["p"]
    assert out == B.serving("k c", {"emoticon": [], "phrase_abbr": [], "token_abbr": [("k", "a\tb")]}, set(), ["a b"])


def test_every_character_is_treated_alike_with_and_without_shortcuts(spark):
    """Squeezed texts skip searches that can't find anything; a character of any kind must not slip through."""
    chars = [chr(i) for i in (*range(1, 0x3100), *range(0xFE00, 0xFF20), *range(0x1D7C0, 0x1D800), *range(0x1F000, 0x1FB00))]
    texts = spark.createDataFrame([(f"a{c}b đẹp",) for c in chars], "t string")
    steps = (text.drop_digit_tokens, text.remove_emoji, text.strip_symbols, text.collapse_repeats)
    differ = [~step(F.col("t"), True).eqNullSafe(step(F.col("t"), False)) for step in steps]
    assert texts.select(*[F.count_if(d) for d in differ]).first() == (0,) * len(steps)


def test_whitespace_of_every_kind_is_stripped(spark):
    spaces = [c for c in map(chr, range(0x3100)) if c.isspace()]
    assert apply_col(spark, text.strip_ws, [f" {c} a{c}b{c} " for c in spaces]) == [f"a{c}b" for c in spaces]
    assert apply_col(spark, text.squeeze_spaces, [f"  {c}  a   {c}   b {c}" for c in spaces]) == [f"a {c} b" if c != " " else "a b" for c in spaces]
    assert apply_col(spark, text.squeeze_spaces, ["", " ", "   ", None]) == ["", "", "", None]


# A made-up dictionary; one expansion holds a tab.
SPACED = CleaningResources(
    stop_words={"space": ["và"], "underscore": ["và"]},
    rules={"emoticon": [(":)", "🙂")], "phrase_abbr": [("sp", "sản\tphẩm")], "token_abbr": [("k", "không"), ("bỏ", "")]},
    lexicon=["giao hàng", "sản phẩm"],
)


def test_whitespace_is_no_longer_looked_for_once_only_spaces_are_left(spark):
    plain = CleaningResources(SPACED.stop_words, {"emoticon": [(":)", "🙂")], "token_abbr": [("k", "không")]}, SPACED.lexicon)
    cleaned = serving_profile(plain).apply(spark.createDataFrame([("a",)], "t string"), "t", "p")
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count(text._STRIP) == 1


def test_profiles_equal_their_steps_applied_one_by_one(spark):
    """Steps in a profile spare searches by what earlier steps leave; alone they spare none."""
    spaces = [c for c in map(chr, range(0x3100)) if c.isspace()]
    made = ["", " ", None, "và", "bỏ", "k bỏ k", "sp", "giao  hàng", "@a b.c", "12", ":)", "kk kkk", "www.a", "sp k và 1 :)"]
    made += [f"{a}sp{c}k{c}.{c}giao{c}hàng{a}:){c}haha{c}1a{c}😍{c}#b{c}và{c}tốtt{a}" for c in spaces for a in ("", c, ". ")]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "i int, t string").repartition(1)
    for profile, names in ((serving_profile, SERVING_STEPS), (training_profile, TRAINING_STEPS)):
        one_by_one = rows.withColumn("p", F.col("t"))
        for name in names:
            one_by_one = apply_step(one_by_one, name, SPACED, "p", "p")
        assert sorted(profile(SPACED).apply(rows, "t", "p").collect()) == sorted(one_by_one.collect())
