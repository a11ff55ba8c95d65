"""Allow or block URLs by host and path rules, and by likeness where no rule fits.

URLs that a rule decides train two character models, one of allowed and one of
blocked URLs: Markov models of several orders, each smoothed by the next lower
one. Other URLs are judged by the difference of their log-likelihoods for each
character, against a limit calibrated on decided URLs kept out of the counts.
Counts are kept by the contexts themselves, in sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import TextSlice, text_slices

ORDERS = 5
# Characters that URLs are made of; all others are one symbol more.
_ALPHABET = ascii_lowercase + "0123456789" + "-._~:/?#[]@!$&'()*+,;=%"
SYMBOLS = 64
# A context is a number of up to ORDERS - 1 symbols; side and order stand before it.
_CONTEXTS = SYMBOLS ** (ORDERS - 1)
_SYMBOL = np.full(256, len(_ALPHABET), np.int64)
_SYMBOL[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
_SYMBOL[[ord(c) for c in ascii_uppercase]] = np.arange(26)
_BINS = 2000
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, _URL, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a host or one above it and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        owner, _, start = rule.partition("/")
        fits = ((host == owner) | host.endswith(f".{owner}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _contexts(piece: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the context of every character, and its symbol; contexts stay within a URL."""
    symbols = _SYMBOL[piece.data]
    place = np.arange(len(symbols)) - np.repeat(piece.offsets[:-1], np.diff(piece.offsets))
    context = np.zeros(len(symbols), np.int64)
    yield context, symbols
    for order in range(1, ORDERS):
        earlier = np.full(len(symbols), SYMBOLS - 1)
        earlier[order:] = symbols[:-order]
        earlier[place < order] = SYMBOLS - 1
        context = context * SYMBOLS + earlier
        yield context, symbols


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, 0 for those that aren't there."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0)


@dataclass
class UrlModel:
    """Counts by sorted key of class (blocked, allowed), order, context and symbol, and the calibrated limit."""

    keys: np.ndarray
    counts: np.ndarray
    limit: float = 0.0

    def __post_init__(self):
        self.contexts, firsts, self.kinds = np.unique(self.keys // SYMBOLS, return_index=True, return_counts=True)
        self.totals = np.add.reduceat(self.counts, firsts) if len(firsts) else self.counts

    def score(self, urls: pa.Array) -> np.ndarray:
        """Mean difference of log-likelihoods for each character, positive for URLs like allowed ones; 0 if empty."""
        scores = np.zeros(len(urls))
        for piece in text_slices(urls):
            chance = np.full((2, len(piece.data)), 1 / SYMBOLS)
            for order, (context, symbol) in enumerate(_contexts(piece)):
                for side in (0, 1):
                    own = (side * ORDERS + order) * _CONTEXTS + context
                    kinds = _find(self.contexts, self.kinds, own)
                    seen = _find(self.contexts, self.totals, own) + kinds
                    mixed = (_find(self.keys, self.counts, own * SYMBOLS + symbol) + kinds * chance[side]) / np.maximum(seen, 1)
                    chance[side] = np.where(seen > 0, mixed, chance[side])
            sums = np.r_[0.0, np.cumsum(np.log(chance[1]) - np.log(chance[0]))]
            sizes = np.diff(piece.offsets)
            scores[piece.first : piece.first + piece.n_texts] = (sums[piece.offsets[1:]] - sums[piece.offsets[:-1]]) / np.maximum(sizes, 1)
        return scores


def url_score(url: Column | str, model: UrlModel) -> Column:
    return F.arrow_udf(lambda urls: pa.array(model.score(urls)), "double")(url)


def fit_url_model(decided: DataFrame) -> UrlModel:
    """Fit on rows (url, allowed). A fifth of them, by hash, only calibrates the limit.

    The counts grow with the number of different runs of ``ORDERS`` characters, not
    with that of URLs. Without URLs of both classes everything scores 0 and is allowed.
    """
    calibrates = F.pmod(F.xxhash64("url"), F.lit(5)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for side in (0, 1):
                own = batch.column("url").filter(pc.equal(batch.column("allowed"), bool(side)))
                for piece in text_slices(own):
                    for order, (context, symbol) in enumerate(_contexts(piece)):
                        keys, n = np.unique(((side * ORDERS + order) * _CONTEXTS + context) * SYMBOLS + symbol, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    rows = decided.where(~calibrates).select("url", "allowed").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, counts = rows.column("key").to_numpy(), rows.column("n").to_numpy()
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    if len(np.unique(keys // (ORDERS * _CONTEXTS * SYMBOLS))) < 2:
        return UrlModel(keys[:0], counts[:0], -1.0)
    model = UrlModel(keys, counts)
    bins = F.floor(F.greatest(F.least(url_score("url", model), F.lit(9.99)), F.lit(-10)) * (_BINS / 20)) + _BINS // 2
    sides = np.zeros((2, _BINS))
    for r in decided.where(calibrates).select("allowed", bins.alias("bin")).groupBy("allowed", "bin").count().collect():
        sides[int(r["allowed"]), r["bin"]] = r["count"]
    # The limit where the share of wrong verdicts, summed over both classes, is least; the middle of such places.
    share = sides / np.maximum(sides.sum(axis=1, keepdims=True), 1)
    wrong = np.r_[0, np.cumsum(share[1])] + share[0].sum() - np.r_[0, np.cumsum(share[0])]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return UrlModel(keys, counts, float(best[len(best) // 2] - _BINS / 2) * 20 / _BINS)


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``), replacing columns of these names.

    ``rules`` maps ``host/path`` to a verdict and is a short list written into the
    plan. A null URL is judged as an empty one, which scores 0.
    """
    host, path = url_parts(url_col)
    rule = matching_rule(host, path, rules)
    allowed = F.lit(False)
    for name, verdict in rules.items():
        allowed = F.when(rule == name, F.lit(verdict == "allow")).otherwise(allowed)
    decided = pages.select(F.col(url_col).alias("url"), rule.alias("rule"), allowed.alias("allowed")).where("rule is not null")
    model = fit_url_model(decided)
    by_model = F.when(url_score(url_col, model) >= model.limit, "allow").otherwise("block")
    verdict = by_model
    for name, given in rules.items():
        verdict = F.when(rule == name, F.lit(given)).otherwise(verdict)
    return pages.withColumns({"host": host, "path": path, "rule": rule, "verdict": verdict})
