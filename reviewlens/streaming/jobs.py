"""Live review jobs on Structured Streaming.

Sources are either a Kafka topic (``kafka_options``: bootstrap servers and
topic) or a folder of landed topic records (partition, offset, timestamp, key,
value). Every query writes through a checkpoint, so a restarted job resumes
after the last committed micro-batch; file sinks commit each batch exactly once.
Stateful queries keep their state in the checkpoint's state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators import messages
from reviewlens.operators.classify import TextClassifier
from reviewlens.operators.cleaning import serving_profile
from reviewlens.sources.dictionaries import CleaningResources
from reviewlens.sources.tables import stream_table

RECORD_COLUMNS = ("partition", "offset", "timestamp", "key", "value")


def kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """Subscribe to a topic from the earliest offset, tolerating offsets lost to
    retention. ``options`` holds kafka.bootstrap.servers and subscribe."""
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").option("failOnDataLoss", "false")
    return reader.options(**options).load()


def feed_stream(
    spark: SparkSession,
    folder: str | None = None,
    name: str = "feed_messages",
    kafka_options: dict | None = None,
    spread: bool = True,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The raw review feed as a stream of topic records.

    With ``spread`` each micro-batch is spread over all cores before the
    CPU-heavy cleaning: a topic is read with at least that many offset-range
    tasks (no shuffle), landed files are repartitioned. ``max_per_trigger``
    caps a micro-batch (offsets for a topic, files for a folder).
    """
    cores = spark.sparkContext.defaultParallelism
    if kafka_options:
        opts = {"minPartitions": str(cores), **kafka_options} if spread else dict(kafka_options)
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return kafka_stream(spark, opts)
    records = stream_table(spark, folder, name, max_files_per_trigger=max_per_trigger)
    return records.repartition(cores) if spread else records


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def land_records(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every topic record, byte for byte, to a Parquet folder."""
    w = records.select(*RECORD_COLUMNS).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(w.option("path", path).outputMode("append"), trigger).start()


def sentiment_messages(records: DataFrame, res: CleaningResources) -> DataFrame:
    """Per record: partition, offset and the JSON result message value."""
    decoded = messages.decode_reviews(records)
    scored = messages.score_reviews(decoded, serving_profile(res))
    return scored.select(
        "partition", "offset", messages.encode_result_value(F.col("processed_comment"), F.col("sentiment")).alias("value")
    )


def start_sentiment_job(
    records: DataFrame,
    res: CleaningResources,
    checkpoint: str,
    path: str | None = None,
    kafka_options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean and score each record and publish ``{processed_comment, sentiment}``.

    Results go to a Kafka topic (value only, unkeyed) or are appended to the
    Parquet folder ``path`` with the record's partition and offset.
    """
    out = sentiment_messages(records, res)
    if kafka_options:
        w = out.select(F.col("value").cast("binary").alias("value")).writeStream.format("kafka").options(**kafka_options)
    else:
        w = out.writeStream.format("parquet").option("path", path)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, trigger).start()


def show_batch(batch: DataFrame, epoch_id: int) -> None:
    """Default viewer: up to 10 rows of the micro-batch, untruncated."""
    batch.show(10, truncate=False)


def start_monitor(
    results: DataFrame,
    checkpoint: str,
    viewer: Callable[[DataFrame, int], None] = show_batch,
    seen_path: str | None = None,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Every ``interval``, decode the new result messages and hand the batch to
    ``viewer``; with ``seen_path`` each batch is also kept (once per batch id)."""
    decoded = messages.decode_results(results)

    def each(batch: DataFrame, epoch_id: int) -> None:
        viewer(batch, epoch_id)
        if seen_path:
            batch.write.mode("overwrite").parquet(f"{seen_path}/batch={epoch_id}")

    w = decoded.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(processingTime=interval).start()


def _upsert_each(path: str):
    """foreachBatch sink writing each batch's updated rows under its batch id;
    rewriting a batch id on replay keeps the sink exactly-once."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={epoch_id}")

    return each


def start_dedupe(records: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Stateful de-duplication of redeliveries: copies share partition, key and
    value; the kept copy is the one with the smallest offset.

    A streaming aggregation keeps the smallest offset per copy set in the state
    store and emits updated sets each batch, so the answer is exact whatever
    order copies arrive in.
    """
    agg = records.groupBy("partition", "key", "value").agg(F.min("offset").alias("offset"))
    w = agg.writeStream.outputMode("update").foreachBatch(_upsert_each(path)).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_deduped(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path)
    return rows.groupBy("partition", "key", "value").agg(F.min("offset").alias("offset")).select(
        "partition", "offset", "key", "value"
    )


def start_item_windows(
    records: DataFrame,
    res: CleaningResources,
    checkpoint: str,
    path: str,
    lateness: str = "30 minutes",
    window: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly (UTC-aligned) messages, scored and positive counts per product key.

    The watermark trails the latest record time by ``lateness``, wider than the
    feed's out-of-order span, so no record is dropped; closed windows leave the
    state store. Updated windows are written each batch.
    """
    keyed = records.withColumn("item_key", messages.item_key(F.col("key")))
    decoded = messages.decode_reviews(keyed, keep=("partition", "offset", "timestamp", "item_key"))
    scored = messages.score_reviews(decoded, serving_profile(res))
    agg = (
        scored.withWatermark("timestamp", lateness)
        .groupBy("item_key", F.window("timestamp", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("sentiment").alias("scored"),
            F.sum(F.when(F.col("sentiment") == 1, 1).otherwise(0)).cast("long").alias("positive"),
        )
        .select("item_key", F.col("w.start").alias("window_start"), "messages", "scored", "positive")
    )
    w = agg.writeStream.outputMode("update").foreachBatch(_upsert_each(path)).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest version of each key across the batches of an upsert sink."""
    rows = spark.read.parquet(path)
    vals = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*vals), F.col("batch")).alias("v"))
    return latest.select(*keys, "v.*")


def start_model_scoring(
    records: DataFrame, classifier: TextClassifier, checkpoint: str, path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score each record's comment with a saved classifier (its own cleaning
    profile); null, empty-after-cleaning or corrupt input gets null."""
    decoded = messages.decode_reviews(records)
    scored = classifier.score_text(decoded, "comment").select("partition", "offset", "processed", "prediction")
    w = scored.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(w.outputMode("append"), trigger).start()
