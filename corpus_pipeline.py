"""Raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps, in the columns
of ``docs``; the last returns the packed pieces. ``folder`` holds the tables
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import jobs
from reviewlens.llm.decontamination import drop_contaminated
from reviewlens.llm.near_dedup import drop_near_duplicates
from reviewlens.llm.packing import pack_pieces, token_pieces
from reviewlens.llm.quality_classifier import fit_quality_model, quality_score
from reviewlens.llm.secret_scan import redact_secrets
from reviewlens.llm.storage import Scratch
from reviewlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, doesn't reject."""
    model = fit_quality_model(docs, read_table(spark, folder, "labels").where(~jobs.held_out(5, 0)))
    return docs.where(quality_score("text", model) >= jobs.QUALITY_THRESHOLD)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, on shingles of five words."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat items of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark; ``n_chars`` follows."""
    return docs.withColumn("text", redact_secrets("text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_pieces(token_pieces(docs, jobs.tokenizer_path()).withColumnRenamed("id", "doc_id"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", remove_benchmark_copies),
    ("secret redaction", redact),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = Scratch(spark).store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
