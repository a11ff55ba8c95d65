"""Text features: tokens, bigrams, hashed term frequencies and TF-IDF.

Bigrams come from MLlib's ``NGram`` and hashing from ``HashingTF`` (32-bit
MurmurHash3, seed 42, of the UTF-8 bytes), the same stages a fitted classifier
uses. Whole-term TF-IDF is computed with grouped aggregations and one salted join
of document-term counts to document frequencies.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 2000


def word_tokens(text: Column) -> Column:
    """Tokens of an already-normalized text (single spaces); '' and null give []
    (MLlib's NGram does not accept a null array)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda t: t != "")


def with_bigrams(df: DataFrame, text_col: str = "text") -> DataFrame:
    tok = df.withColumn("tokens", word_tokens(F.col(text_col)))
    return NGram(n=2, inputCol="tokens", outputCol="bigrams").transform(tok)


def hashed_counts(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(sample_id, bucket, count) for every bucket hit by a row's bigrams."""
    tf = HashingTF(numFeatures=num_features, inputCol="bigrams", outputCol="tf").transform(df)
    vector = F.unwrap_udt("tf")
    cells = tf.select("sample_id", F.explode(F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("count"))).alias("c"))
    return cells.select("sample_id", "c.bucket", "c.count")


def term_totals(docs: DataFrame, terms_col: str, *by: str) -> DataFrame:
    """occurrences and documents of every term (column ``term``), per ``by``.

    Every term is sent once for each occurrence and once more for each document,
    so one partial aggregation per term is all that is shuffled.
    """
    marks = F.concat(
        F.transform(terms_col, lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(terms_col), lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))),
    )
    return docs.select(*by, F.explode(marks).alias("m")).groupBy(*by, "m.term").agg(
        F.sum("m.o").cast("long").alias("occurrences"), F.sum("m.d").cast("long").alias("documents")
    )


def tf_idf(docs: DataFrame, salts: int = 32) -> DataFrame:
    """Weight = occurrences x ln((N + 1) / (df + 1)), terms kept whole.

    N is the number of documents; df(t) the documents holding t. A term's
    documents are dealt over ``salts`` join keys, each with a copy of its
    frequency, so a term that every document holds spreads over many tasks.
    """
    n_docs = docs.count()
    salt = F.pmod(F.xxhash64("sample_id"), F.lit(salts)).cast("int")
    counts = docs.select("sample_id", salt.alias("salt"), F.explode("bigrams").alias("term")).groupBy("sample_id", "salt", "term").agg(F.count(F.lit(1)).alias("tf"))
    frequency = term_totals(docs, "bigrams").select("term", "documents", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    weight = F.col("tf") * F.log((F.lit(n_docs) + 1) / (F.col("documents") + 1))
    return counts.join(frequency, ["term", "salt"]).select("sample_id", "term", weight.cast("double").alias("weight"))


def top_terms_per_label(docs: DataFrame, k: int = 20, salt: int = 64) -> DataFrame:
    """The k most frequent bigrams per label (ties by ascending bigram) with
    occurrences and documents.

    Counting is one grouped aggregation. The top-k runs in two steps:
    first per (label, hash bucket of the bigram), then over the few survivors,
    so a label holding most of the corpus never ranks its whole vocabulary in
    one task.
    """
    stats = term_totals(docs, "bigrams", "label").withColumnRenamed("term", "bigram")
    order = [F.col("occurrences").desc(), F.col("bigram").asc()]
    bucket = F.pmod(F.xxhash64("bigram"), F.lit(salt))
    local = stats.withColumn("_r", F.row_number().over(Window.partitionBy("label", bucket).orderBy(*order)))
    cand = local.where(F.col("_r") <= k).drop("_r")
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int"), "bigram", "occurrences", "documents"
    )


def setting_words(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set a product's low-rated reviews apart: item_id, rank, word, low_reviews, other_reviews, gap.

    ``reviews`` holds item_id, low (boolean) and the review's distinct words. gap is the share of the
    product's low reviews with the word less that share of its others; only words with a gap above 0 count, and
    products without reviews of both kinds have none. Equal gaps rank by word.
    """
    kinds = [F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews")]
    totals = reviews.groupBy("item_id").agg(*kinds).where("low_reviews > 0 and other_reviews > 0").withColumnsRenamed({"low_reviews": "lows", "other_reviews": "others"})
    counts = reviews.select("item_id", "low", F.explode("words").alias("word")).groupBy("item_id", "word").agg(*kinds).join(totals, "item_id")
    # Over the common denominator lows * others, gaps are whole numbers and compare exactly.
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    ahead = counts.withColumn("ahead", exact("low_reviews", "others") - exact("other_reviews", "lows")).where("ahead > 0")
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("ahead"), "word")))
    gap = F.col("low_reviews") / F.col("lows") - F.col("other_reviews") / F.col("others")
    return ranked.where(F.col("rank") <= k).select("item_id", F.col("rank").cast("int"), "word", "low_reviews", "other_reviews", gap.alias("gap"))
