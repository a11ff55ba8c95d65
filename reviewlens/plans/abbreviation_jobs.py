"""Jobs that expand ambiguous abbreviations from their context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import datasets
from reviewlens.operators import disambiguate as D
from reviewlens.operators.cleaning import materialize
from reviewlens.operators.word_tables import locate_terms
from reviewlens.sources.tables import read_table

IDS = list(datasets.SPAN_COLUMNS)


def annotations(spark: SparkSession, folder: str, reuse: bool = False) -> DataFrame:
    """Annotation rows: the deduplicated spans (latest split kept).

    With ``reuse`` the result is checkpointed once, for jobs that read it
    several times (vocabulary, encoders and the model fit)."""
    ann = datasets.dedupe_keep_last(read_table(spark, folder, "abbreviation_spans"))
    return materialize(ann) if reuse else ann


def span_mask(spark: SparkSession, folder: str) -> DataFrame:
    return D.with_positions(annotations(spark, folder)).select(*IDS, "positions")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct expansions with their zero-based rank in code-point order."""
    origins = annotations(spark, folder).where(F.col("origin").isNotNull()).select("origin").distinct()
    # Sorted ranges, each numbered from the count of the ranges before it.
    ranges = materialize(origins.repartitionByRange("origin").sortWithinPartitions("origin").select("origin", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("n")))
    parts = ranges.groupBy("part").agg(F.count("*").alias("rows"), F.min("n").alias("first"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    return ranges.join(parts.select("part", "first", before.alias("before")), "part").select("origin", (F.col("n") - F.col("first") + F.col("before")).cast("int").alias("label_index"))


def one_hot_abbreviation(spark: SparkSession, folder: str) -> DataFrame:
    ann = annotations(spark, folder)
    model = D.fit_index(ann, "abb", "feature_index", keep_invalid=True)
    out = model.transform(ann)
    n = len(model.labels)
    idx = F.when(F.col("feature_index") < n, F.col("feature_index").cast("int"))
    return out.select(*IDS, idx.alias("feature_index"))


def vocabulary_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    ann = annotations(spark, folder, reuse=True)
    weights = D.fit_vocabulary(ann, "cmt")
    texts = ann.groupBy(F.sha2("cmt", 256).alias("digest")).agg(F.first("cmt").alias("cmt")).select("cmt")
    return D.tfidf_long(texts, weights, "cmt").select("cmt", "term", "weight")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of [one-hot abb | span mask | vocabulary TF-IDF] per annotation."""
    ann = annotations(spark, folder, reuse=True)
    abbs = sorted(r[0] for r in ann.select("abb").distinct().collect())
    a = len(abbs)
    abb_ix = F.create_map(*[x for i, s in enumerate(abbs) for x in (F.lit(s), F.lit(i))])
    onehot = ann.select(*IDS, F.element_at(abb_ix, F.col("abb")).alias("index"), F.lit(1.0).alias("value"))
    mask = D.with_positions(ann).select(*IDS, F.explode("positions").alias("p")).select(
        *IDS, (F.col("p") + a).alias("index"), F.lit(1.0).alias("value")
    )
    weights = D.fit_vocabulary(ann, "cmt")
    text = D.tfidf_long(ann, weights, "cmt").select(*IDS, (F.col("j") + a + D.MASK_WIDTH).alias("index"), F.col("weight").alias("value"))
    return onehot.unionByName(mask).unionByName(text).where(F.col("value") != 0).select(
        *IDS, F.col("index").cast("int"), F.col("value").cast("double")
    )


def locate_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a listed ambiguous abbreviation; the list may have any length."""
    comments = read_table(spark, folder, "labelled_comments").select("sample_id", "free_text")
    return locate_terms(comments, "free_text", read_table(spark, folder, "ambiguous_terms"), D.MASK_WIDTH)


def _predicted(spark: SparkSession, folder: str) -> DataFrame:
    model = D.fit_expansion_model(annotations(spark, folder, reuse=True))
    comments = read_table(spark, folder, "labelled_comments").select("sample_id", F.col("free_text").alias("cmt"))
    return model.predict(locate_abbreviations(spark, folder).join(comments, "sample_id"))


def predict_expansion(spark: SparkSession, folder: str) -> DataFrame:
    return _predicted(spark, folder).select("sample_id", "abb", "start_index", "expansion")


def splice_expansions(spark: SparkSession, folder: str) -> DataFrame:
    """Each annotated span of its comment replaced by the annotated expansion."""
    ann = annotations(spark, folder).where(
        F.col("origin").isNotNull() & (F.col("end_index") <= F.length("cmt"))
    )
    expanded = F.overlay(F.col("cmt"), F.col("origin"), F.col("start_index") + 1, F.col("end_index") - F.col("start_index"))
    return ann.select(*IDS, expanded.alias("expanded"))


def expand_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every located abbreviation replaced by its predicted expansion.

    Occurrences are grouped per comment (a group is bounded by the occurrences
    in 8,000 characters), joined back to the comments and spliced right to left.
    """
    pred = _predicted(spark, folder)
    per_comment = pred.groupBy("sample_id").agg(
        F.collect_list(F.struct("start_index", "end_index", "expansion")).alias("spans")
    )
    comments = read_table(spark, folder, "labelled_comments").where(F.col("free_text").isNotNull())
    joined = comments.select("sample_id", "free_text").join(per_comment, "sample_id", "left")
    text = F.when(F.col("spans").isNull(), F.col("free_text")).otherwise(D.splice(F.col("free_text"), F.col("spans")))
    return joined.select("sample_id", text.alias("text"))


# SQL statements of the same results (DuckDB dialect, tables as views).
_ANNOTATIONS_SQL = """
SELECT abb, start_index, end_index, cmt, origin FROM abbreviation_spans
GROUP BY abb, start_index, end_index, cmt, origin
"""

SPAN_MASK_SQL = """
SELECT abb, start_index, end_index, cmt, origin,
       CAST(CASE WHEN least(end_index, 8000) > start_index THEN range(start_index, least(end_index, 8000))
                 ELSE [] END AS INTEGER[]) AS positions
FROM (""" + _ANNOTATIONS_SQL + """) a
"""

ENCODE_LABELS_SQL = """
SELECT origin, CAST(row_number() OVER (ORDER BY origin) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT origin FROM abbreviation_spans WHERE origin IS NOT NULL) o
"""

ONE_HOT_ABBREVIATION_SQL = """
SELECT a.abb, start_index, end_index, cmt, origin, CAST(i.ix AS INTEGER) AS feature_index
FROM (""" + _ANNOTATIONS_SQL + """) a
JOIN (SELECT abb, row_number() OVER (ORDER BY abb) - 1 AS ix FROM (SELECT DISTINCT abb FROM abbreviation_spans) d) i
  ON a.abb = i.abb
"""

SPLICE_EXPANSIONS_SQL = """
SELECT abb, start_index, end_index, cmt, origin,
       substring(cmt, 1, start_index) || origin || substring(cmt, end_index + 1) AS expanded
FROM (""" + _ANNOTATIONS_SQL + """) a
WHERE origin IS NOT NULL AND end_index <= length(cmt)
"""


def expansion_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out check of the expansion model, per abbreviation.

    Fit on the 'train' annotation rows, score the 'test' rows with a known
    origin on their own spans, and compare with always choosing the sense most
    often seen with that abbreviation in training: abb, rows, model_accuracy,
    baseline_accuracy.
    """
    ann = annotations(spark, folder, reuse=True)
    train = ann.where(F.col("split") == "train")
    test = ann.where((F.col("split") == "test") & F.col("origin").isNotNull())
    scored = D.fit_expansion_model(train).predict(test)
    counts = train.where(F.col("origin").isNotNull()).groupBy("abb", "origin").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent sense per abbreviation (ties: smallest origin).
    common = counts.groupBy("abb").agg(
        F.min_by("origin", F.struct((-F.col("n")).alias("neg_n"), F.col("origin").alias("o"))).alias("common")
    )
    joined = scored.join(common, "abb", "left")
    return joined.groupBy("abb").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("expansion") == F.col("origin")).cast("double")).alias("model_accuracy"),
        F.avg(F.coalesce(F.col("common") == F.col("origin"), F.lit(False)).cast("double")).alias("baseline_accuracy"),
    )
