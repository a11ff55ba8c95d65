import math
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from reviewlens.llm.packing import END_ID, fullest_combination, pack_pieces, plan_sequences, token_pieces

# Texts made up for the test, with white space of many kinds between and inside words.
TEXTS = [
    "One two  three\nfour \n five\t six don't  ", " lead", "", None, "é à b   c　 d  　e  f", "x " * 5000,
    "a\r\n b \x0b c\x1c d\u0085 e déjà vu à la  carte", "<|endoftext|> end", "a  <|endoftext|><|endoftext|>  b <|endoftext|>c <|endoftext| >", "<|endof", "text|> x", "<|endoftext|>", "naïve 'S it's 12 345 !? ??  😀 ok​ z", "   ",
]


def test_pieces_restore_the_tokenizers_ids(spark, tokenizer_file):
    random.seed(3)
    texts = TEXTS + ["".join(random.choices("ab \n\té à1'! ", k=random.randrange(60))) for _ in range(400)]
    texts += ["".join(random.choices(["<|endoftext|>", "<|", " ", "\n", "é", "\u00a0", "ab"], k=random.randrange(12))) for _ in range(200)]
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], repr(text)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 64 for r in own[1:]) and 1 <= own[0].length <= 64


def least_sequences(counts, capacity):
    """A lower bound: pieces that can't share a sequence, and what the rest adds in volume."""
    best = 0
    for k in [0, *(n for n in counts if n <= capacity // 2)]:
        alone = sum(c for n, c in counts.items() if n > capacity - k)
        large = {n: c for n, c in counts.items() if capacity - k >= n > capacity / 2}
        room = sum((capacity - n) * c for n, c in large.items())
        rest = sum(n * c for n, c in counts.items() if capacity / 2 >= n >= k)
        best = max(best, alone + sum(large.values()) + max(0, math.ceil((rest - room) / capacity)))
    return best


def test_fullest_combination_equals_trying_all():
    r = random.Random(1)
    for _ in range(200):
        available = {r.randrange(1, 30): r.randrange(1, 4) for _ in range(5)}
        room = r.randrange(0, 60)
        sums = {0}
        for n, count in available.items():
            sums = {s + n * k for s in sums for k in range(count + 1)}
        chosen = fullest_combination(available, room)
        assert all(k <= available[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


def test_plan_uses_every_piece_and_few_sequences():
    r = random.Random(2)
    counts = {n: r.randrange(1, 50) for n in r.sample(range(1, 257), 120)}
    plan = plan_sequences(counts, 256)
    used = {}
    for copies, combination in plan:
        assert sum(n * k for n, k in combination.items()) <= 256
        for n, k in combination.items():
            used[n] = used.get(n, 0) + copies * k
    assert used == counts
    assert sum(copies for copies, _ in plan) <= 1.01 * least_sequences(counts, 256)


def test_places_are_gapless(spark):
    r = random.Random(4)
    rows = [(i, r.choice([1, 7, 7, 7, 30, 64, r.randrange(1, 65)]), "x") for i in range(3000)]
    packed = pack_pieces(spark.createDataFrame(rows, "n int, length long, offset string"), capacity=64).collect()
    assert sorted((p.n, p.length) for p in packed) == sorted((n, size) for n, size, _ in rows)
    sequences = {}
    for p in packed:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.01 * least_sequences(Counter(size for _, size, _ in rows), 64)


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, tokenizer_file)).count() == 0
