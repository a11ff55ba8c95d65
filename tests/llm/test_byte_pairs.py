import os
import random
from hashlib import sha256
from time import process_time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from reviewlens.llm import jobs
from reviewlens.llm.byte_pairs import PART_CHARS, SPLIT, BytePairs, PerfectHash, _Merged, decode_ids, encode_text, merge_pairs, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(jobs.tokenizer_path(jobs.RANKS))


def test_perfect_hash_is_minimal():
    for n in (0, 1, 2, 7, 5000):
        hashes = np.random.default_rng(n).integers(0, 1 << 63, n, np.uint64)
        assert sorted(PerfectHash.build(hashes)(hashes).tolist()) == list(range(n))
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 5], np.uint64))


def merged_one_by_one(word, ranks):
    parts = [bytes([b]) for b in word]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_merging_takes_the_least_rank_first():
    r = random.Random(1)
    for _ in range(300):
        ranks = {bytes([b]): i for i, b in enumerate(b"abc")}
        words = {"".join(r.choices("abc", k=r.randrange(2, 6))).encode() for _ in range(20)}
        ranks |= {w: i + 3 for i, w in enumerate(r.sample(sorted(words), len(words)))}
        word = bytes(r.choices(b"abc", k=r.randrange(1, 25)))
        assert merge_pairs(word, ranks) == merged_one_by_one(word, ranks)


def test_known_words_are_found_without_going_through_all_that_is_remembered():
    hashes = np.random.default_rng(3).permutation(np.arange(1, 800_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    merged = _Merged()
    ids_of = lambda new: [[int(i), 7] for i in new]
    merged.add(hashes, ids_of)

    def seconds(call):
        times = []
        for _ in range(5):
            start = process_time()
            call()
            times.append(process_time() - start)
        return min(times)

    assert seconds(lambda: merged.add(hashes[:500], ids_of)) < seconds(lambda: np.sort(hashes)) / 5
    merged.add(np.array([5, 6], np.uint64), lambda new: [[1, 2, 3]] * len(new))
    firsts, counts = merged.find(np.r_[hashes[:500], np.uint64(5)])
    assert merged.ids[firsts[:500]].tolist() == list(range(500)) and counts.tolist() == [2] * 500 + [3]


def test_texts_give_the_ids_of_the_reference_library_and_come_back(spark, ranks):
    r = random.Random(2)
    # Texts made up for the test: odd white space, scripts, symbols, names of special tokens.
    pieces = ["a", "B", "é", "ß", "中文", "😀", "1", "²", "'s", "'ll", "'", " ", "  ", "\n", "\r\n", "\t", " ", "　", "\x1c", "\x85", ".", "!?", "the", " token", "<|endoftext|>", "​", "́", "_"]
    texts = ["".join(r.choices(pieces, k=r.randrange(40))) for _ in range(1500)]
    texts += [None, "", " ", "same", "same", "x" * 50_000, "word and another " * (PART_CHARS // 8), "no_space" * (PART_CHARS // 6) + " \n end  "]
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    vocabulary = BytePairs(ranks)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    ids = rows.select("id", "text", encode_text("text", vocabulary).alias("ids"))
    for row in ids.select("*", decode_ids("ids", vocabulary).alias("back")).collect():
        assert row.ids == library.encode_ordinary(row.text or ""), repr(row.text)[:200]
        assert bytes(row.back) == (row.text or "").encode()
    assert ids.limit(0).collect() == []


def test_decoding_refuses_what_the_vocabulary_lacks(ranks):
    vocabulary = BytePairs(ranks)
    assert vocabulary.decode(pa.array([None, [], [1, 2]], pa.list_(pa.int32()))).to_pylist()[:2] == [b"", b""]
    for bad in ([[1 << 20]], [[-1]], [[None, 3]]):
        with pytest.raises(ValueError):
            vocabulary.decode(pa.array(bad, pa.list_(pa.int32())))
    with pytest.raises(ValueError):
        BytePairs({b"a": 0})


def test_job_gives_digests_of_all_documents(spark, data_root, ranks):
    folder = os.path.join(data_root, "odd")
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    digest = lambda b: sha256(b).hexdigest()
    want = []
    for d in docs:
        ids = library.encode_ordinary(d.text or "")
        want.append((d.doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest((d.text or "").encode())))
    assert sorted(map(tuple, jobs.document_tokens(spark, folder).collect()), key=repr) == sorted(want, key=repr)
