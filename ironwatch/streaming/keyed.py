"""Streams whose outputs are functions of a message log grouped by a key (alerts per machine, samples per alert,
recommendations per alert).

Each micro-batch ``b``:
1. appends its messages to the log, partitioned by a hash bucket of the key and tagged ``batch_id=b``;
2. recomputes the output for the keys the batch touched, reading only their buckets of the log;
3. writes those outputs and the list of touched keys under ``batch_id=b``.
The current output is, per key, the rows of the latest batch that recomputed it, so a key whose output shrank
(a re-scored prediction no longer at risk) loses its old rows.  Outputs are written with dynamic partition
overwrite per batch, so a replayed batch rewrites exactly its own rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import alerts as alert_ops
from ironwatch.operators import feedback as fb
from ironwatch.operators import recommend as rec
from ironwatch.operators import upsert
from ironwatch.sources import messages
from ironwatch.streaming.windowed import _write

BUCKETS = 64


class KeyedRecomputeStream:
    def __init__(self, output_dir: str, key: str, compute: Callable[[DataFrame], DataFrame],
                 log_key: Callable[[DataFrame], DataFrame] | None = None):
        self.output_dir = output_dir
        self.key = key
        self.compute = compute
        self.log_key = log_key or (lambda df: df)

    def path(self, name: str) -> str:
        return os.path.join(self.output_dir, name)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = self.log_key(batch).where(F.col(self.key).isNotNull())
        keyed = keyed.withColumn("_bucket", F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)))
        _write(keyed.withColumn("batch_id", F.lit(batch_id)), self.path("log"), ["_bucket", "batch_id"])
        touched = keyed.select(self.key, "_bucket").distinct().persist()
        # at most BUCKETS values: they prune the log scan to the touched buckets
        buckets = [r["_bucket"] for r in touched.select("_bucket").distinct().collect()]
        if buckets:
            log = spark.read.parquet(self.path("log")).where(F.col("_bucket").isin(buckets)
                                                             & (F.col("batch_id") <= batch_id))
            rows = log.join(touched, [self.key, "_bucket"], "left_semi").drop("_bucket", "batch_id")
            out = self.compute(rows)
            _write(out.withColumn("batch_id", F.lit(batch_id)), self.path("output"), ["batch_id"])
            _write(touched.drop("_bucket").withColumn("batch_id", F.lit(batch_id)), self.path("touched"),
                   ["batch_id"])
        touched.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        latest = spark.read.parquet(self.path("touched")).groupBy(self.key).agg(F.max("batch_id").alias("batch_id"))
        out = spark.read.parquet(self.path("output"))
        return out.join(latest, [self.key, "batch_id"]).drop("batch_id")


def message_stream(spark: SparkSession, source: str, schema: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A log of messages (explicit schema, never inferred) as a stream, from its earliest message."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(source)


def json_stream(spark: SparkSession, source: str, fields: dict[str, str], required: str, fmt: str = "text",
                kafka_options: dict[str, str] | None = None) -> DataFrame:
    """A topic of JSON messages as a stream of typed rows, such as alerts (``messages.ALERT_FIELDS``) or reviews
    (``messages.REVIEW_FIELDS``).  ``source`` is a folder of lines, or with ``fmt='kafka'`` a topic.  ``accepted`` is false
    for messages that are no object with the ``required`` field; their text stays in ``value``."""
    if fmt == "kafka":
        options = {"startingOffsets": "earliest", "subscribe": source, **(kafka_options or {})}
        raw = spark.readStream.format("kafka").options(**options).load().select(F.col("value").cast("string").alias("value"))
    else:
        raw = spark.readStream.schema("value string").format(fmt).load(source)
    return messages.read_objects(raw, fields, required)


def start(stream: DataFrame, job: KeyedRecomputeStream, checkpoint: str):
    return stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint).start()


def online_alerts(output_dir: str) -> KeyedRecomputeStream:
    """Prediction messages -> merged predictions -> threshold, feature and consecutive alerts, per machine."""
    def compute(rows: DataFrame) -> DataFrame:
        return alert_ops.all_alerts(upsert.PREDICTIONS.merge(rows))
    return KeyedRecomputeStream(output_dir, "machine_id", compute)


def review_samples(output_dir: str, windows: DataFrame) -> KeyedRecomputeStream:
    """Review messages -> training sample per alert from the nearest feature window (``windows`` is the static
    nearest-window table)."""
    def compute(rows: DataFrame) -> DataFrame:
        return fb.review_samples(rows, windows).select(*fb.SAMPLE_COLUMNS)
    return KeyedRecomputeStream(output_dir, "alert_id", compute,
                                log_key=lambda df: df.where(F.trim(F.col("alert_id")) != ""))


def review_feedback(output_dir: str) -> KeyedRecomputeStream:
    """Review messages -> latest label feedback per alert."""
    return KeyedRecomputeStream(output_dir, "alert_id", upsert.merge_review_feedback,
                                log_key=lambda df: df.where(F.trim(F.col("alert_id")) != ""))


def recommendations(output_dir: str, library: DataFrame) -> KeyedRecomputeStream:
    """Alert messages -> one recommendation per alert against a case library built once at start."""
    def compute(rows: DataFrame) -> DataFrame:
        return rec.recommend(upsert.ALERTS.merge(rows), library)
    return KeyedRecomputeStream(output_dir, "alert_id", compute)
