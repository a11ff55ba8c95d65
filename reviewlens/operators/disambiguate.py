"""Context-dependent expansion of ambiguous abbreviations.

Annotated occurrences (abbreviation, span, comment, intended expansion) train a
multinomial logistic regression on three feature blocks: a one-hot of the
abbreviation, an 8,000-wide mask of the span's character positions, and an
L2-normalized TF-IDF of the comment over a top-1,200 vocabulary. Encoders are
fitted once on a chosen fit table; occurrences found in new comments are scored
as a table and spliced back right to left, so earlier offsets stay valid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, StringIndexer, VectorAssembler
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.datasets import SPAN_COLUMNS
from reviewlens.operators.features import term_totals

MASK_WIDTH = 8000
VOCABULARY_SIZE = 1200
# Lower-cased maximal runs of two or more word characters.
TERM = r"[\p{L}\p{N}_]{2,}"


def span_positions(start: Column, end: Column, width: int = MASK_WIDTH) -> Column:
    """Ascending positions p with start <= p < end and p < width ([] if none)."""
    stop = F.least(end, F.lit(width))
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<int>"))


def with_positions(spans: DataFrame) -> DataFrame:
    return spans.withColumn("positions", span_positions(F.col("start_index"), F.col("end_index")))


def fit_index(df: DataFrame, col: str, out: str, keep_invalid: bool = False) -> StringIndexerModel:
    """Sorted (code-point order) string index over the distinct values."""
    return StringIndexer(
        inputCol=col, outputCol=out, stringOrderType="alphabetAsc", handleInvalid="keep" if keep_invalid else "skip"
    ).fit(df.where(F.col(col).isNotNull()))


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


@dataclass
class TermWeights:
    """Vocabulary (ascending) and smoothed IDF (+1) of a fitted corpus."""

    vocabulary: list[str]
    idf: list[float]


def fit_vocabulary(rows: DataFrame, text_col: str = "cmt", size: int = VOCABULARY_SIZE) -> TermWeights:
    """Top ``size`` terms by total count (ties by ascending term) and their IDF
    ln((N + 1) / (df + 1)) + 1 over the rows of ``rows``.

    Counting is a grouped aggregation; only the top ``size`` terms (a bound set
    by the parameter) reach the driver.
    """
    n_docs = rows.count()
    stats = term_totals(rows.select(terms(F.col(text_col)).alias("t")), "t").withColumnsRenamed({"occurrences": "total", "documents": "df"})
    top = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(size).collect()
    vocab = sorted(r["term"] for r in top)
    dfs = {r["term"]: r["df"] for r in top}
    idf = [math.log((n_docs + 1) / (dfs[t] + 1)) + 1.0 for t in vocab]
    return TermWeights(vocab, idf)


def tfidf_vector(df: DataFrame, weights: TermWeights, text_col: str, out: str) -> DataFrame:
    """L2-normalized TF-IDF vector over the fitted vocabulary (ascending order)."""
    cv = CountVectorizerModel.from_vocabulary(weights.vocabulary, inputCol="_terms", outputCol="_tf")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(weights.idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
    x = df.withColumn("_terms", terms(F.col(text_col)))
    return norm.transform(scaled.transform(cv.transform(x))).drop("_terms", "_tf", "_tfidf")


def tfidf_long(df: DataFrame, weights: TermWeights, text_col: str = "cmt") -> DataFrame:
    """Each row once per vocabulary term in its text, with term, its index j and weight; no shuffle."""
    vector = F.unwrap_udt("_v")
    cells = tfidf_vector(df, weights, text_col, "_v").select(*df.columns, F.explode(F.arrays_zip(vector["indices"].alias("j"), vector["values"].alias("w"))).alias("_c"))
    names = F.array(*[F.lit(t) for t in weights.vocabulary])
    return cells.select(*df.columns, F.get(names, F.col("_c.j")).alias("term"), F.col("_c.j").alias("j"), F.col("_c.w").alias("weight"))


@dataclass
class ExpansionModel:
    """Fitted encoders and classifier for abbreviation expansion."""

    abbs: list[str]
    origins: list[str]
    weights: TermWeights
    classifier: LogisticRegressionModel

    def features(self, occ: DataFrame) -> DataFrame:
        """Assemble [one-hot abb | span mask | tf-idf of cmt] for rows holding
        abb, start_index, end_index and cmt."""
        a = len(self.abbs)
        abb_ix = F.create_map(*[x for i, s in enumerate(self.abbs) for x in (F.lit(s), F.lit(i))])
        x = occ.withColumn("_ai", F.try_element_at(abb_ix, F.col("abb")))
        x = x.withColumn("_pos", span_positions(F.col("start_index"), F.col("end_index")))
        x = tfidf_vector(x, self.weights, "cmt", "_text_vec")
        # One-hot and mask are sparse vectors over fixed vocabularies.
        onehot = CountVectorizerModel.from_vocabulary([str(i) for i in range(a)], inputCol="_ai_s", outputCol="_abb_vec")
        mask = CountVectorizerModel.from_vocabulary(
            [str(i) for i in range(MASK_WIDTH)], inputCol="_pos_s", outputCol="_pos_vec", binary=True
        )
        x = x.withColumn("_ai_s", F.when(F.col("_ai").isNull(), F.array()).otherwise(F.array(F.col("_ai").cast("string"))))
        x = x.withColumn("_pos_s", F.transform("_pos", lambda p: p.cast("string")))
        x = mask.transform(onehot.transform(x))
        asm = VectorAssembler(inputCols=["_abb_vec", "_pos_vec", "_text_vec"], outputCol="features")
        return asm.transform(x).drop("_ai", "_pos", "_ai_s", "_pos_s", "_abb_vec", "_pos_vec", "_text_vec")

    def predict(self, occ: DataFrame) -> DataFrame:
        """Adds ``expansion``: the highest-probability origin."""
        scored = self.classifier.transform(self.features(occ))
        names = F.array(*[F.lit(o) for o in self.origins])
        return scored.withColumn("expansion", F.element_at(names, F.col("prediction").cast("int") + 1)).drop(
            "features", "rawPrediction", "probability", "prediction"
        )


def fit_expansion_model(annotations: DataFrame, max_iter: int = 300) -> ExpansionModel:
    """Fit on annotation rows (dedupe first): abbreviations and vocabulary come
    from all rows, the classifier from the rows with a non-null origin."""
    rows = annotations.where(F.col("origin").isNotNull())
    abbs = sorted(r[0] for r in annotations.select("abb").distinct().collect())
    origins = sorted(r[0] for r in rows.select("origin").distinct().collect())
    weights = fit_vocabulary(annotations, "cmt")
    stub = ExpansionModel(abbs, origins, weights, None)
    o_ix = F.create_map(*[x for i, s in enumerate(origins) for x in (F.lit(s), F.lit(float(i)))])
    train = stub.features(rows).withColumn("label", F.element_at(o_ix, F.col("origin")))
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=0.001, standardization=False, featuresCol="features", labelCol="label")
    stub.classifier = lr.fit(train)
    return stub


def splice(text: Column, spans: Column) -> Column:
    """Replace spans (array of struct start_index, end_index, expansion), right to
    left, so offsets of earlier spans stay valid; the tail is kept."""
    ordered = F.sort_array(spans, asc=False)
    return F.aggregate(
        ordered,
        text,
        lambda acc, s: F.overlay(acc, s["expansion"], s["start_index"] + 1, s["end_index"] - s["start_index"]),
    )
