"""Document quality from supervised subword embeddings.

Words, repeats of a word and character n-grams are hashed into one table of learned vectors; a
document is the average of its vectors, and a softmax layer turns it into class
probabilities. Vectors and layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled rows; scoring runs on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import TextSlice, hash_words, mix, text_slices

BUCKET_BITS = 18
NGRAMS = (2, 3, 4)
_STEP = np.uint32(0x01000193)
_BYTE_CODES = (mix(np.arange(256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def feature_buckets(piece: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature families of a slice, one at a time: bucket numbers, and per text the range of its features."""
    words = hash_words(piece, lower=False)
    yield (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.bounds
    # One more feature for each word that repeats the one before it, whatever the word.
    repeats = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    repeats = repeats[~np.isin(repeats, words.bounds)]
    yield np.zeros(len(repeats), np.int32), np.searchsorted(repeats, words.bounds)
    codes, n = _BYTE_CODES[piece.data], len(piece.data)
    for size in NGRAMS:
        if n < size:
            yield np.zeros(0, np.int32), np.zeros_like(piece.offsets)
            continue
        folded = np.full(n - size + 1, size, np.uint32)
        for k in range(size):
            folded = (folded ^ codes[k : n - size + 1 + k]) * _STEP
        buckets = ((folded ^ (folded >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
        # n-grams that would reach into the next text are left out
        inside = np.ones(len(buckets), bool)
        for k in range(1, size):
            cut = piece.offsets[1:-1] - k
            inside[cut[(cut >= 0) & (cut < len(buckets))]] = False
        kept = np.flatnonzero(inside)
        yield buckets[kept], np.searchsorted(kept, piece.offsets)


@dataclass
class QualityModel:
    """Two classes need only the difference of their logits: one number per bucket."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 of each text; null and empty texts get that of no features."""
        scores = np.empty(len(texts))
        for piece in text_slices(texts):
            total, count = np.zeros(piece.n_texts), np.zeros(piece.n_texts)
            for buckets, bounds in feature_buckets(piece):
                sums = np.r_[0.0, np.cumsum(self.weights[buckets], dtype=np.float64)]
                total += sums[bounds[1:]] - sums[bounds[:-1]]
                count += np.diff(bounds)
            logit = self.bias + total / np.maximum(count, 1)
            scores[piece.first : piece.first + piece.n_texts] = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
        return scores


def train(texts: pa.Array, labels: np.ndarray, dim: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit on texts labelled 0 or 1. Without rows of both classes, every text gets the share of class 1 (0.5 without rows)."""
    labels = np.asarray(labels, np.int64)
    if len(labels) == 0 or labels.min() == labels.max():
        share = labels.mean() if len(labels) else 0.5
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    examples = []
    for piece in text_slices(texts):
        families = list(feature_buckets(piece))
        for i in range(piece.n_texts):
            own = np.concatenate([b[r[i] : r[i + 1]] for b, r in families])
            ids, counts = np.unique(own, return_counts=True)
            examples.append((ids, (counts / max(1, len(own))).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    class_weight = len(labels) / (2 * np.bincount(labels, minlength=2))
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for i in random.permutation(len(labels)):
            ids, share = examples[i]
            now = rate * (1 - done / steps) * class_weight[labels[i]]
            done += 1
            hidden = share @ vectors[ids]
            logits = hidden @ layer + bias
            output = np.exp(logits - logits.max())
            error = output / output.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= now * np.outer(hidden, error)
            bias -= now * error
            # The average makes each vector's share tiny; a step per mean share keeps them moving.
            if len(ids):
                vectors[ids] -= now * np.outer(share / max(float(share @ share), 1e-3) * 0.2, back)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 4000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows whose id, label or text is null are not learned from. Whole texts are
    used. The bound keeps the sample small enough for one task at any corpus
    size; it limits learning only, never scoring.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
        .join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", F.xxhash64("text")).limit(max_rows).select("text", "label")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("label", pa.int32())]))
        model = train(rows.column("text").combine_chunks(), rows.column("label").to_numpy())
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "bias": model.bias}])

    # The sample is trained on in one task, so the driver receives only the model.
    fitted = sample.coalesce(1).mapInArrow(fit, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"]) if fitted else train(pa.array([], pa.string()), np.zeros(0))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Column: probability that a text is of class 1, never null."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)
