"""Word pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts pairs of neighbouring tokens and brings the pairs of a context
together; each group writes its counts as arrays sorted by hash. Workers that
score texts map those files into memory, so they share one copy and read only
the pages they need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch
from reviewlens.llm.words import hash_words, mix, text_slices
from reviewlens.session import work_dir

# Stand for the start and the end of a text; no word has a reserved hash but by chance.
START, END = np.uint64(1), np.uint64(2)
GROUP_BYTES = 16 << 20
BUFFERED_TOKENS = 4_000_000
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def text_tokens(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with an end after each, the token before each, and the texts' new ranges."""
    tokens = np.insert(hashes, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = START
    return tokens, before, bounds


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + tokens)


def _group_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((mix(hashes) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, where each first stands, and the sums of the values over it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    firsts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    return ordered[firsts], order[firsts], [np.add.reduceat(v[order], firsts) if len(firsts) else v[:0] for v in values]


def _write(folder: str, name: str, arrays: list[np.ndarray]) -> str:
    """One file of consecutive arrays of equal length; a name of its own for every attempt."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    path = f"{path}/{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(path) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).data)
    return f"{folder}/{path.rsplit('/', 1)[1]}"


def _map(uri: str) -> np.ndarray:
    """The file's bytes mapped into memory; files of a remote store are first copied beside the worker."""
    store, path = fs.FileSystem.from_uri(uri)
    if urlsplit(uri).scheme in ("", "file"):
        return np.memmap(path, np.uint8, "r")
    copy = tempfile.TemporaryFile()
    with store.open_input_stream(path) as source:
        while part := source.read(8 << 20):
            copy.write(part)
    copy.flush()
    return np.memmap(copy, np.uint8, "r")


@dataclass
class HashArrays:
    """Values by hash, in one sorted file for each group of hashes."""

    names: list[str]
    sizes: list[int]
    kinds: list[str]
    _open: dict[int, list[np.ndarray]] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _arrays(self, group: int) -> list[np.ndarray]:
        if group not in self._open:
            data, at, arrays = _map(self.names[group]), 0, []
            for kind in ("u8", *self.kinds):
                end = at + self.sizes[group] * np.dtype(kind).itemsize
                arrays.append(data[at:end].view(kind))
                at = end
            self._open[group] = arrays
        return self._open[group]

    def find(self, groups: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """Per key its values, zero where it is unknown."""
        found = [np.zeros(len(keys), kind) for kind in self.kinds]
        order = np.lexsort((keys, groups))
        edges = np.searchsorted(groups[order], np.arange(len(self.names) + 1))
        for group in np.flatnonzero(np.diff(edges)).tolist():
            if not self.sizes[group]:
                continue
            own = order[edges[group] : edges[group + 1]]
            known, *values = self._arrays(group)
            place = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            hit = known[place] == keys[own]
            for out, v in zip(found, values):
                out[own[hit]] = v[place[hit]]
        return found


def discounts(counts: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of entries seen once, twice and more, from how many are seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(0, c) for c in counts)
    if not (n1 and n2):
        return np.array([0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.0]
    return np.clip(raw, 0.05, [0.95, 1.9, 2.8])


@dataclass
class LanguageModel:
    """Counts on shared storage and the few numbers that turn them into probabilities."""

    groups: int
    pairs: HashArrays
    contexts: HashArrays
    words: HashArrays
    n_tokens: int
    n_distinct: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_backoff: float

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: n_tokens, n_known, base_score (add-one unigrams) and score, both in log10."""
        out = {"n_tokens": np.zeros(len(texts), np.int64), "n_known": np.zeros(len(texts), np.int64), "base_score": np.zeros(len(texts)), "score": np.zeros(len(texts))}
        for piece in text_slices(texts):
            words = hash_words(piece)
            tokens, before, bounds = text_tokens(words.hashes, words.bounds)
            distinct, each = np.unique(tokens, return_inverse=True)
            count, followed = self.words.find(_group_of(distinct, self.groups), distinct)
            base = np.log10((count + 1) / (self.n_tokens + self.n_distinct + 1))
            lower = np.maximum(followed - self._discount(followed, self.word_discounts), 0) / max(1, self.n_pairs) + self.word_backoff / (self.n_distinct + 1)
            contexts, of = np.unique(before, return_inverse=True)
            total, ones, twos, more = self.contexts.find(_group_of(contexts, self.groups), contexts)
            seen = np.maximum(total, 1)
            backoff = np.where(total > 0, (self.pair_discounts @ np.array([ones, twos, more], float)) / seen, 1.0)
            (pair,) = self.pairs.find(_group_of(contexts, self.groups)[of], pair_keys(before, tokens))
            pair = pair.astype(float)
            chance = np.maximum(pair - self._discount(pair, self.pair_discounts), 0) / seen[of] + backoff[of] * lower[each]
            rows = slice(piece.first, piece.first + piece.n_texts)
            out["n_tokens"][rows] = np.diff(bounds)
            out["n_known"][rows] = np.add.reduceat((count > 0)[each].astype(np.int64), bounds[:-1])
            out["base_score"][rows] = np.add.reduceat(base[each], bounds[:-1])
            out["score"][rows] = np.add.reduceat(np.log10(chance), bounds[:-1])
        return out

    @staticmethod
    def _discount(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
        return np.r_[0.0, by][np.minimum(counts, 3).astype(np.int64)]


def _seen(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all texts of ``docs``; null counts as the empty text, which is one end token.

    Repeated rows count as often as they stand. From an empty table comes a model
    for which every token is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    groups = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    folder = work_dir(spark, "language-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            before, tokens = (np.concatenate(x) for x in zip(*buffer))
            buffer.clear()
            _, firsts, (n,) = _sums(pair_keys(before, tokens), np.ones(len(tokens), np.uint32))
            before, tokens, n = before[firsts], tokens[firsts], n.astype("u4")
            group = _group_of(before, groups)
            order = np.lexsort((before, group))
            before, tokens, n, group = before[order], tokens[order], n[order], group[order]
            used = np.unique(group)
            edges = np.r_[np.searchsorted(group, used), len(group)].tolist()
            cut = lambda a: pa.array([a[s:e].tobytes() for s, e in zip(edges[:-1], edges[1:])], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(used), cut(before), cut(tokens), cut(n)], names=["group", "before", "token", "n"])

        waiting = 0
        for batch in batches:
            for piece in text_slices(batch.column(0)):
                words = hash_words(piece)
                tokens, before, _ = text_tokens(words.hashes, words.bounds)
                buffer.append((before, tokens))
                waiting += len(tokens)
                if waiting >= BUFFERED_TOKENS:
                    yield flush()
                    waiting = 0
        if buffer:
            yield flush()

    def joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])

    file_columns = "name:string,size:long,seen:array<long>,total:long"

    def write_pairs(table: pa.Table) -> pa.Table:
        """Write the pairs and contexts of a group; return what they tell of each second token."""
        before, tokens, n = joined(table, "before", "u8"), joined(table, "token", "u8"), joined(table, "n", "u4")
        keys, firsts, (n,) = _sums(pair_keys(before, tokens), n.astype(np.int64))
        before, tokens = before[firsts], tokens[firsts]
        group = table.column("group")[0].as_py()
        contexts, _, values = _sums(before, n, *(x.astype(np.int64) for x in (n == 1, n == 2, n > 2)))
        pairs_file = {"name": _write(folder, "pairs", [keys, n.astype("f4")]), "size": len(keys), "seen": _seen(n), "total": int(n.sum())}
        contexts_file = {"name": _write(folder, "contexts", [contexts, *(v.astype("i8") for v in values)]), "size": len(contexts), "seen": [], "total": 0}
        tokens, _, (count, followed) = _sums(tokens, n, np.ones(len(n), np.int64))
        to = _group_of(tokens, groups)
        order = np.argsort(to, kind="stable")
        used = np.unique(to)
        edges = np.r_[np.searchsorted(to[order], used), len(to)].tolist()
        cut = lambda a: [a[order[s:e]].tobytes() for s, e in zip(edges[:-1], edges[1:])]
        rows = len(used)
        columns = {
            "group": [group, *used.tolist()], "pairs": [pairs_file, *[None] * rows], "contexts": [contexts_file, *[None] * rows],
            "token": [None, *cut(tokens)], "count": [None, *cut(count)], "followed": [None, *cut(followed.astype("u4"))],
        }
        return pa.table(columns, schema=pairs_schema)

    file_schema = pa.struct([("name", pa.string()), ("size", pa.int64()), ("seen", pa.list_(pa.int64())), ("total", pa.int64())])
    pairs_schema = pa.schema([("group", pa.int64()), ("pairs", file_schema), ("contexts", file_schema), ("token", pa.binary()), ("count", pa.binary()), ("followed", pa.binary())])

    def write_words(table: pa.Table) -> pa.Table:
        """Write how often each token of a group occurs, and after how many different ones."""
        followed = joined(table, "followed", "u4").astype(np.int64)
        tokens, _, (count, followed) = _sums(joined(table, "token", "u8"), joined(table, "count", "i8"), followed)
        name = _write(folder, "words", [tokens, count, followed])
        row = {"group": table.column("group")[0].as_py(), "name": name, "size": len(tokens), "seen": _seen(followed), "total": int(count.sum())}
        return pa.Table.from_pylist([row], schema=pa.schema([("group", pa.int64()), *file_schema]))

    scratch = Scratch(spark)
    counted = texts.mapInArrow(count, "group long, before binary, token binary, n binary")
    file = f"struct<{file_columns}>"
    first = scratch.store(counted.groupBy("group").applyInArrow(write_pairs, f"group long, pairs {file}, contexts {file}, token binary, count binary, followed binary"), "pair-counts")
    # One row for each group of hashes: as many as the corpus has times 16 MB.
    pair_files = {r["group"]: r for r in first.where("pairs is not null").select("group", "pairs", "contexts").collect()}
    word_files = {r["group"]: r for r in first.where("token is not null").groupBy("group").applyInArrow(write_words, f"struct<group:long,{file_columns}>").collect()}
    scratch.keep_only()

    def arrays(found: dict, kinds: list[str]) -> HashArrays:
        return HashArrays([found[g]["name"] if g in found else "" for g in range(groups)], [found[g]["size"] if g in found else 0 for g in range(groups)], kinds)

    pairs, contexts = ({g: r[k] for g, r in pair_files.items()} for k in ("pairs", "contexts"))
    total = lambda found: [sum(r["seen"][i] for r in found.values()) for i in range(4)]
    n_pairs, n_distinct = sum(r["size"] for r in pairs.values()), sum(r["size"] for r in word_files.values())
    word_seen = total(word_files)
    by = discounts(word_seen)
    more = n_distinct - word_seen[0] - word_seen[1]
    return LanguageModel(
        groups, arrays(pairs, ["f4"]), arrays(contexts, ["i8"] * 4), arrays(word_files, ["i8", "i8"]),
        sum(r["total"] for r in word_files.values()), n_distinct, n_pairs, discounts(total(pairs)), by,
        float(by @ [word_seen[0], word_seen[1], more]) / n_pairs if n_pairs else 1.0,
    )


SCORE_TYPE = "struct<n_tokens:long,n_known:long,base_score:double,score:double>"


def language_score(text, model: LanguageModel):
    """Column: token counts and log10 probabilities of a text; null is scored as the empty text."""

    def score(texts: pa.Array) -> pa.Array:
        found = model.score(texts)
        return pa.StructArray.from_arrays([pa.array(v) for v in found.values()], names=list(found))

    return F.arrow_udf(score, SCORE_TYPE)(text)
