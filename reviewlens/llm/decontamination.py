"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of consecutive words. A window can only
occur where its rarest shingle occurs, so that one shingle is its whole prefix:
documents are joined on it, and each candidate is verified word by word at the
place it implies. Everything here is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch

WINDOW = 13
SHINGLE = 3
# Shingles matched in one pass over the documents: 16 MB of keys at most are broadcast.
BLOCK_KEYS = 1_000_000
_NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, _NOT_IN_WORDS), "")


def _shingle_key(array: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *(F.get(F.col(array), at + k) for k in range(size)))


def _windows(scratch: Scratch, benchmark: DataFrame, item_col: str, text_col: str, window: int) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window, w, size), and which items have them (window, item)."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(text_col).alias("words")).where(F.size("words") > 0)
    cut = items.select("item", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))).alias("at"))
    cut = scratch.store(cut.select("item", F.slice("words", F.col("at") + 1, F.lit(window)).alias("w")), "item-windows")
    distinct = scratch.store(cut.select("w").distinct().select(F.monotonically_increasing_id().alias("window"), "w", F.size("w").alias("size")), "windows")
    return distinct, scratch.store(cut.join(distinct, "w").select("window", "item").distinct(), "window-items")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: id, row (hash of id and text), n_words, n_hit, items, contaminated.

    ``n_hit`` counts the words inside any occurrence of a window of ``window``
    consecutive item words (a shorter item is one window); ``items`` are the
    sorted distinct ids, as strings, of the items those windows come from. A
    document is contaminated if a twentieth or more of its words are hit. Null
    and empty texts have no words; repeated rows are judged each; items without
    an id hit words but are not listed. An empty benchmark hits nothing.
    """
    scratch = Scratch(docs.sparkSession)
    windows, window_items = _windows(scratch, benchmark, item_col, item_text_col, window)
    shingles = windows.withColumn("length", F.least("size", F.lit(SHINGLE))).withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("length"))))
    keys = F.coalesce(*(F.when(F.col("length") == n, _shingle_key("w", F.col("offset"), n)) for n in range(1, SHINGLE + 1)))
    shingles = scratch.store(shingles.withColumn("key", keys), "shingles")
    lengths = sorted(r["length"] for r in shingles.select("length").distinct().collect()) or [SHINGLE]
    blocks = 1 + shingles.select("key").distinct().count() // BLOCK_KEYS

    texts = docs.select(F.monotonically_increasing_id().alias("n"), F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), words(text_col).alias("words"))
    # Position -1 stands for the document itself, the others for the shingles that begin there.
    places = texts.select("n", "id", "row", "words", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    own = [F.when(F.col("at") >= 0, _shingle_key("words", F.col("at"), n)) for n in lengths]
    places = places.withColumn("key", own[0] if len(own) == 1 else F.explode(F.array(*own)))
    first = F.greatest(F.col("at") - (window - 1), F.lit(0))
    blocks_found = []
    for block in range(blocks):
        wanted = shingles.select(F.col("key").alias("wanted")).where(F.pmod("wanted", F.lit(blocks)) == block).distinct()
        hits = places.join(F.broadcast(wanted), F.col("key") == F.col("wanted"), "left").where(F.col("wanted").isNotNull() | ((F.col("at") < 0) if block == 0 else F.lit(False)))
        hits = hits.select(
            "n", "at", "key",
            F.when(F.col("at") < 0, F.struct("id", "row", F.size("words").alias("n_words"))).alias("doc"),
            F.when(F.col("at") >= 0, first).alias("first"),
            F.when(F.col("at") >= 0, F.slice("words", first + 1, F.lit(2 * window - 1))).alias("near"),
        )
        hits = scratch.store(hits, "shingle-hits")
        blocks_found.append(hits)
    found = reduce(DataFrame.union, blocks_found)

    counts = found.where("at >= 0").groupBy("key").count()
    rarest = shingles.join(counts, "key").groupBy("window").agg(F.min(F.struct("count", "key", "offset")).alias("r"))
    prefixes = scratch.store(rarest.select("window", "r.key", "r.offset").join(windows, "window"), "prefixes")
    start = F.col("at") - F.col("offset")
    occurrences = found.where("at >= 0").join(prefixes, "key").withColumn("start", start).where(
        (F.col("start") >= F.col("first")) & (F.slice("near", F.greatest(F.col("start") - F.col("first"), F.lit(0)) + 1, F.col("size")) == F.col("w"))
    )
    occurrences = scratch.store(occurrences.select("n", "start", "size", "window").distinct(), "occurrences")
    # A document's own occurrences are bounded by its length.
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "size")), lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    hit = occurrences.groupBy("n").agg(F.size(covered).alias("n_hit"))
    items = occurrences.select("n", "window").distinct().join(window_items, "window").groupBy("n").agg(F.sort_array(F.collect_set("item")).alias("items"))
    results = scratch.store(hit.join(items, "n", "left"), "contaminated")
    scratch.keep_only(*blocks_found, results)
    n_hit, n_words = F.coalesce("n_hit", F.lit(0)).cast("long"), F.col("doc.n_words").cast("long")
    return found.where("at < 0").select("n", "doc").distinct().join(results, "n", "left").select(
        "doc.id", "doc.row", n_words.alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones, in its own columns."""
    judged = contamination(docs, benchmark, id_col, text_col)
    dropped = Scratch(docs.sparkSession).store(judged.where("contaminated").select("row").distinct(), "dropped")
    return docs.join(dropped, F.xxhash64(id_col, text_col) == dropped["row"], "left_anti")
