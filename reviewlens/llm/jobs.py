"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.byte_pairs import BytePairs, decode_ids, encode_text, read_ranks
from reviewlens.llm.decontamination import contamination
from reviewlens.llm.language_model import fit_language_model, language_score
from reviewlens.llm.licences import find_licences, known_licences
from reviewlens.llm.near_dedup import near_duplicates
from reviewlens.llm.packing import pack_pieces, token_pieces
from reviewlens.llm.quality_classifier import fit_quality_model, quality_score
from reviewlens.llm.quality_rules import apply_quality_rules
from reviewlens.llm.secret_scan import secret_spans
from reviewlens.llm.suffix_dedup import remove_repeats
from reviewlens.llm.url_filter import judge_urls
from reviewlens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path(file: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out(7, 2)))
    scored = docs.select("doc_id", held_out(7, 2).alias("held_out"), language_score("text", model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it is kept."""
    judged = apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that every document is or states."""
    known = spark.createDataFrame(known_licences(), "name string, text string")
    return find_licences(read_table(spark, folder, "documents"), known).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048; ids as a checksum of each piece."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_path())
    pieces = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain patterns' spans, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    judged = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.size("items").cast("long")
    return judged.select(F.col("id").alias("doc_id"), "n_words", "n_hit", items.alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in an earlier one, and a digest of what is left."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, on shingles of two words."""
    marked = near_duplicates(read_table(spark, folder, "documents"), shingle=2)
    return marked.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and decoded again: digests of both."""
    vocabulary = BytePairs(read_ranks(tokenizer_path(RANKS)))
    coded = read_table(spark, folder, "documents").select("doc_id", encode_text("text", vocabulary).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )
