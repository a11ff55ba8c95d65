"""Feature, training, scoring and evaluation jobs on the labelled corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import classify, features, messages, metrics, reports
from reviewlens.operators.cleaning import materialize, serving_profile, training_profile
from reviewlens.plans.label_jobs import training_texts
from reviewlens.plans.report_jobs import consolidate_reviews
from reviewlens.session import work_dir
from reviewlens.sources.dictionaries import CleaningResources
from reviewlens.sources.tables import read_table, spread

# Per model, the setting to tune and its candidates.
TUNING_GRIDS = {"tree": ("maxDepth", (5, 10, 17)), "logistic": ("regParam", (0.3, 0.03, 0.003))}
# Clean comments count as positive, offensive ones as negative.
CLASS_SENTIMENT = {0: 1, 1: 0}


def labelled_rows(spark: SparkSession, folder: str, res: CleaningResources | None = None, splits: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a parsable label (2 collapsed to 1) and a non-empty
    training-cleaned text: sample_id, split, label, text."""
    t = training_texts(spark, folder, res, splits)
    return t.where(F.col("label").isNotNull() & (F.length("text") > 0))


def bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Bigrams of the training-cleaned text of every row with text."""
    return features.with_bigrams(training_texts(spark, folder)).select("sample_id", "bigrams")


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    return features.hashed_counts(features.with_bigrams(training_texts(spark, folder)))


def _train_docs(spark: SparkSession, folder: str) -> DataFrame:
    return features.with_bigrams(labelled_rows(spark, folder, splits=("train",)))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    return features.tf_idf(_train_docs(spark, folder))


def top_bigrams_per_label(spark: SparkSession, folder: str) -> DataFrame:
    return features.top_terms_per_label(_train_docs(spark, folder).where(F.col("label").isin(0, 1)), k=20)


def _prepared(spark: SparkSession, folder: str, res: CleaningResources) -> DataFrame:
    # The cleaned rows are persisted by training_texts; the fits reuse them.
    return classify.prepare(labelled_rows(spark, folder, res, ("train", "test")))


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    res = CleaningResources.load(spark, folder)
    rows = _prepared(spark, folder, res)
    return classify.cross_validate(rows.where(F.col("split") == "train"))


def train_classifier(spark: SparkSession, folder: str, kind: str, model_path: str | None = None, grid: list[dict] | None = None):
    """Fit on split 'train' (choosing among the settings of ``grid``), save with the training profile (overwriting) and
    return (classifier, prepared rows)."""
    res = CleaningResources.load(spark, folder)
    rows = _prepared(spark, folder, res)
    model = classify.fit_selected(kind, rows.where(F.col("split") == "train"), grid)
    clf = classify.TextClassifier(model, "training", res)
    clf.save(model_path or work_dir(spark, f"{kind}-classifier"))
    return clf, rows


def _test_predictions(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    clf, rows = train_classifier(spark, folder, kind)
    test = rows.where(F.col("split") == "test")
    return classify.predict(clf.model, test).select("sample_id", "label", "prediction", "probability")


def train_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(spark, folder, "tree").select("sample_id", "label", "prediction")


def train_logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(spark, folder, "logistic").select("sample_id", "label", "prediction")


def score_text(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(spark, folder, "logistic").select("sample_id", "probability", "prediction")


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the in-memory model next to those of its reloaded copy."""
    path = work_dir(spark, "logistic-classifier")
    clf, rows = train_classifier(spark, folder, "logistic", path)
    test = rows.where(F.col("split") == "test")
    again = classify.TextClassifier.load(spark, path)
    a = classify.predict(clf.model, test).select("sample_id", "prediction")
    b = classify.predict(again.model, test).select("sample_id", F.col("prediction").alias("reloaded_prediction"))
    return a.join(b, "sample_id")


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """accuracy, weightedPrecision, weightedRecall and f1 of the logistic
    model's test predictions, from one confusion table."""
    preds = _test_predictions(spark, folder, "logistic")
    s = metrics.summary(metrics.confusion_counts(preds))
    return s.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"))
                    for name, col in (
                        ("accuracy", "accuracy"),
                        ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall"),
                        ("f1", "weighted_f1"),
                    )
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def tune_text_classifier(spark: SparkSession, folder: str, grids: dict = TUNING_GRIDS, model_path: str | None = None) -> DataFrame:
    """5-fold accuracy of every candidate setting, and the test accuracy of each model's best one.

    The best models are refitted on all training rows and saved with their cleaning profile under
    ``model_path``, one folder per model.
    """
    res = CleaningResources.load(spark, folder)
    rows = _prepared(spark, folder, res)
    train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
    model_path = model_path or work_dir(spark, "tuned-classifiers")
    out = []
    for kind, (setting, values) in grids.items():
        tuned = classify.tune(kind, train, [{setting: v} for v in values])
        classify.TextClassifier(tuned.bestModel, "training", res).save(f"{model_path}/{kind}")
        right = (F.col("prediction") == F.col("label")).cast("double")
        accuracy = classify.predict(tuned.bestModel, test).agg(F.avg(right)).first()[0]
        best = tuned.bestModel.stages[-1].getOrDefault(setting)
        out += [(kind, float(v), float(m), v == best, accuracy if v == best else None) for v, m in zip(values, tuned.avgMetrics)]
    return spark.createDataFrame(out, "model string, setting double, cv_accuracy double, chosen boolean, test_accuracy double")


def compare_classifiers(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Test confusion matrix of each classifier, fitted on word pairs alone and on single words with pairs.

    All models are saved with their cleaning profile under ``model_path``, one folder per model and kind of features.
    """
    res = CleaningResources.load(spark, folder)
    rows = _prepared(spark, folder, res)
    train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
    model_path = model_path or work_dir(spark, "compared-classifiers")
    tables = []
    for kind in classify.CLASSIFIERS:
        for name, ngrams in (("pairs", classify.PAIRS), ("words_and_pairs", classify.WORDS_AND_PAIRS)):
            model = classify.text_pipeline(kind, ngrams).fit(train)
            classify.TextClassifier(model, "training", res, ngrams).save(f"{model_path}/{kind}-{name}")
            matrix = metrics.confusion_matrix(classify.predict(model, test))
            tables.append(matrix.select(F.lit(kind).alias("model"), F.lit(name).alias("features"), "*"))
    return reduce(DataFrame.unionByName, tables)


def train_rating_sentiment(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Sentiment learnt from the star ratings of all reviews, tried on the fifth of comments that it didn't see.

    3 stars say nothing; 4 and 5 count as positive. Equal comments are held out together. The model is saved with
    its cleaning, which keeps stop words: some of them carry the sentiment.
    """
    reviews = consolidate_reviews(spark, folder).where("comment is not null and rating in (1, 2, 4, 5)")
    rows = reviews.select("order_id", "comment", (F.col("rating") > 3).cast("int").alias("label"), (classify.fold_of(F.col("comment")) == 0).alias("held_out"))
    rules = CleaningResources(rules=CleaningResources.load(spark, folder).rules)
    cleaned = materialize(training_profile(rules).apply(rows.repartition("order_id"), "comment", "text").withColumn("label_d", F.col("label").cast("double")))
    model = classify.rating_pipeline().fit(cleaned.where("not held_out"))
    classify.TextClassifier(model, "training", rules, classify.WORDS_AND_PAIRS).save(model_path or work_dir(spark, "rating-sentiment"))
    return classify.predict(model, cleaned.where("held_out")).select("order_id", "label", "probability", "prediction")


def model_vs_keyword_sentiment(spark: SparkSession, folder: str, label_map: dict[int, int] = CLASS_SENTIMENT) -> DataFrame:
    """Per product key, how often the trained classifier and the keyword rule agree on the feed's comments."""
    clf, _ = train_classifier(spark, folder, "logistic")
    records = reports.with_item_key(spread(read_table(spark, folder, "feed_messages")))
    decoded = messages.decode_reviews(records, keep=("item_key",))
    scored = clf.score_text(messages.score_reviews(decoded, serving_profile(clf.resources)), "comment")
    both = scored.select("item_key", "sentiment", classify.class_sentiment(F.col("prediction"), label_map).alias("model_sentiment"))
    return reports.sentiment_agreement(both, "item_key")
