import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reviewlens.llm.language_model import discounts, fit_language_model, language_score


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def brute_force(train, text):
    """The same model from dictionaries: (n_tokens, n_known, base_score, score)."""
    pairs = Counter((a, b) for t in train for a, b in zip(["<s>", *tokens(t)], tokens(t)))
    words, followed, contexts, kinds = Counter(), Counter(), Counter(), defaultdict(Counter)
    for (a, b), n in pairs.items():
        words[b] += n
        followed[b] += 1
        contexts[a] += n
        kinds[a][min(n, 3)] += 1
    seen = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    d, e = discounts(seen(pairs)), discounts(seen(followed))
    total, vocabulary = sum(words.values()), len(words)
    less = lambda n, by: n - by[min(n, 3) - 1] if n else 0
    low = sum(e[min(c, 3) - 1] for c in followed.values()) / len(pairs)
    base = score = 0
    for a, b in zip(["<s>", *tokens(text)], tokens(text)):
        base += math.log10((words[b] + 1) / (total + vocabulary + 1))
        p = less(followed[b], e) / len(pairs) + low / (vocabulary + 1)
        if contexts[a]:
            p = (less(pairs[a, b], d) + sum(d[k - 1] * n for k, n in kinds[a].items()) * p) / contexts[a]
        score += math.log10(p)
    return len(tokens(text)), sum(words[b] > 0 for b in tokens(text)), base, score


def test_scores_equal_plain_counting(spark):
    r = random.Random(6)
    vocabulary = [f"w{i}" for i in range(30)]
    train = [" ".join(r.choices(vocabulary, weights=range(1, 31), k=r.randrange(25))) for _ in range(80)] + [None, "", "É W1\tw1", "w1 " * 50]
    model = fit_language_model(spark.createDataFrame([(t, 1) for t in train], "text string, n int").repartition(3))
    texts = [*train[:20], None, "", "unknown words é É", "W1 w2\nw3"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", language_score("text", model).alias("s")).collect()
    for row in rows:
        assert tuple(row.s) == pytest.approx(brute_force(train, texts[row.i]))


def test_an_empty_corpus_knows_nothing(spark):
    model = fit_language_model(spark.createDataFrame([], "text string"))
    row = spark.createDataFrame([("a b",)], "text string").select(language_score("text", model).alias("s")).first().s
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)
