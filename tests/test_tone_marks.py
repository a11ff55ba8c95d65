"""Restored tone marks against a plain loop over all comments."""

import re
import unicodedata
from collections import Counter, defaultdict

from reviewlens.operators.messages import decode_reviews
from reviewlens.operators.tone_marks import learn_spellings, restore_marks
from reviewlens.plans import feed_jobs
from reviewlens.sources.tables import read_table


def plain(word):
    return "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c)).replace("đ", "d")


def restored(texts):
    counts = defaultdict(Counter)
    form = lambda token: unicodedata.normalize("NFC", token.strip(".,?!").lower())
    for text in texts:
        for token in (text or "").split():
            if re.fullmatch("[a-z]+", plain(form(token))):
                counts[plain(form(token))][form(token)] += 1
    best = {p: min(c, key=lambda w: (-c[w], w)) for p, c in counts.items()}
    for text in texts:
        if text is None:
            yield None, None
            continue
        n, out = 0, []
        for piece in re.split(r"(\s+)", text):
            word = form(piece)
            if best.get(word, word) != word:
                piece, n = piece.replace(piece.strip(".,?!"), best[word]), n + 1
            out.append(piece)
        yield "".join(out), n


def test_spellings_win_by_use(spark):
    # Texts made up for the test; some are written with separate combining marks.
    texts = ["tốt tốt tốt tốt tot", "Tot,  OK", " ok\n!Tot?? to.t tot1 ", unicodedata.normalize("NFD", "tốt đẹp"), "dep dẹp", "ĐẸP DEP", "a à", "...", "", None, "Ka ka kà kà KÀ", "x" * 100_000 + " tot"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = restore_marks(rows, "text", learn_spellings(rows, "text")).orderBy("id").collect()
    assert [(r.text, r.restored) for r in got] == list(restored(texts))
    assert got[1].text == "tốt,  OK" and got[1].restored == 1


def test_feed_comments(spark, sf_odd, tmp_path):
    comments = decode_reviews(read_table(spark, sf_odd, "feed_messages")).collect()
    want = [(c.partition, c.offset, *r) for c, r in zip(comments, restored([c.comment for c in comments]))]
    got = feed_jobs.restore_tone_marks(spark, sf_odd, str(tmp_path / "spellings")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(r.restored or 0 for r in got) > 0
    assert spark.read.parquet(str(tmp_path / "spellings")).columns == ["plain", "spelling", "uses"]
