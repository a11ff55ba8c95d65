"""Streaming jobs run to completion over the landed feed.

Each job reads ``feed_messages`` as a stream (new files in the table are new
records), runs with an ``availableNow`` trigger, and returns what its sink
holds once all available input is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import messages
from reviewlens.operators.classify import TextClassifier
from reviewlens.plans.model_jobs import train_classifier
from reviewlens.session import work_dir
from reviewlens.sources.dictionaries import CleaningResources
from reviewlens.sources.tables import read_table
from reviewlens.streaming import jobs
from reviewlens.streaming.progress import BatchLog


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Land every feed record in a Parquet folder through a checkpoint."""
    base = work_dir(spark, "landed-feed")
    q = jobs.land_records(jobs.feed_stream(spark, folder, spread=False), f"{base}/data", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/data").select(*jobs.RECORD_COLUMNS)


def run_sentiment(spark: SparkSession, folder: str, base: str) -> str:
    res = CleaningResources.load(spark, folder)
    q = jobs.start_sentiment_job(jobs.feed_stream(spark, folder), res, f"{base}/checkpoint", f"{base}/results")
    q.awaitTermination()
    return f"{base}/results"


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return messages.decode_results(spark.read.parquet(path))


def stream_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Live sentiment job: one JSON result per record, read back from its sink."""
    base = work_dir(spark, "stream-sentiment")
    return read_results(spark, run_sentiment(spark, folder, base))


def stream_result_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Records and processing time of every micro-batch of the live sentiment job."""
    base = work_dir(spark, "stream-latency")
    res = CleaningResources.load(spark, folder)
    with BatchLog(spark) as log:
        q = jobs.start_sentiment_job(jobs.feed_stream(spark, folder), res, f"{base}/checkpoint", f"{base}/results")
        q.awaitTermination()
        return spark.createDataFrame(log.batches(q), "batch_id bigint, records bigint, processing_ms bigint")


def stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the result messages every 5 seconds; return every row handed to
    the viewer."""
    base = work_dir(spark, "stream-monitor")
    results = run_sentiment(spark, folder, base)
    schema = spark.read.parquet(results).schema
    q = jobs.start_monitor(
        spark.readStream.schema(schema).parquet(results), f"{base}/monitor-checkpoint", seen_path=f"{base}/seen"
    )
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{base}/seen").select("partition", "offset", "processed_comment", "sentiment")


def dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "dedupe")
    q = jobs.start_dedupe(jobs.feed_stream(spark, folder, spread=False), f"{base}/checkpoint", f"{base}/sets")
    q.awaitTermination()
    return jobs.read_deduped(spark, f"{base}/sets")


def sentiment_by_item_window(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "item-windows")
    res = CleaningResources.load(spark, folder)
    q = jobs.start_item_windows(jobs.feed_stream(spark, folder), res, f"{base}/checkpoint", f"{base}/windows")
    q.awaitTermination()
    return jobs.read_latest(spark, f"{base}/windows", ["item_key", "window_start"])


def score_stream_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the logistic classifier, then score the feed stream with
    the saved copy."""
    base = work_dir(spark, "stream-model")
    train_classifier(spark, folder, "logistic", f"{base}/model")
    clf = TextClassifier.load(spark, f"{base}/model")
    q = jobs.start_model_scoring(jobs.feed_stream(spark, folder), clf, f"{base}/checkpoint", f"{base}/scores")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/scores").select("partition", "offset", "processed", "prediction")


def _drops(spark: SparkSession, folder: str) -> list[DataFrame]:
    feed = read_table(spark, folder, "feed_messages")
    mid = feed.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("mid"))
    tagged = feed.join(F.broadcast(mid), "partition").withColumn("drop", (F.col("offset") > F.col("mid")).cast("int"))
    return [tagged.where(F.col("drop") == i).drop("mid", "drop") for i in (0, 1)]


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The live sentiment job, stopped after the first half of each partition's
    records and resumed from its checkpoint when the rest has landed."""
    base = work_dir(spark, "stream-resume")
    landing, ckpt, out = f"{base}/landing", f"{base}/checkpoint", f"{base}/results"
    res = CleaningResources.load(spark, folder)
    first, second = _drops(spark, folder)
    first.write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    for drop in (None, second):
        if drop is not None:
            drop.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        q = jobs.start_sentiment_job(stream, res, ckpt, out)
        q.awaitTermination()
    return read_results(spark, out)
