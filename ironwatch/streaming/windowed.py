"""Streaming window features with delivery-order lateness, exactly once across restarts.

``readStream`` delivers the sensor topic (a Kafka topic, or a folder of Parquet files in delivery order) and
``foreachBatch`` runs the batch operators on each micro-batch:

1. parse and strictly validate (invalid raw messages optionally go to a quarantine folder);
2. the lateness watermark of every reading = max(event_time of everything delivered before it): the carried
   maximum of earlier batches combined with the in-batch running maximum (``lateness.max_before``);
3. valid readings are appended to the clean detail table; readings kept in their windows are appended to a
   window-input table partitioned by hour of window start;
4. the windows touched by the batch are recomputed from the window-input table (only the touched hours are read)
   and written as this batch's feature rows; the current feature table is the latest row per window.

Every output of batch ``b`` lands in partitions tagged ``batch_id=b`` and is written with dynamic partition
overwrite, and the carried maximum is stored per batch, so replaying a batch after a failure rewrites exactly
its own rows: no lost or doubled rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import lateness, windows
from ironwatch.operators.scoring import DEFAULT_MODEL_VERSION, score_fallback
from ironwatch.schemas import FEATURE_TABLE_COLUMNS
from ironwatch.sources import files, sensor

HOUR_MS = 3_600_000


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def tumbling_assign(size_ms: int) -> Callable[[DataFrame], DataFrame]:
    def assign(r: DataFrame) -> DataFrame:
        return windows.assign_tumbling_window(r, size_ms)
    return assign


def sliding_assign(size_ms: int, slide_ms: int) -> Callable[[DataFrame], DataFrame]:
    def assign(r: DataFrame) -> DataFrame:
        return windows.assign_sliding_windows(r, size_ms, slide_ms)
    return assign


class WindowedFeatureStream:
    """State and outputs of one streaming window-feature job under ``output_dir``."""

    def __init__(self, output_dir: str, assign: Callable[[DataFrame], DataFrame], size_ms: int, bound_ms: int,
                 quarantine: bool = False, score_version: str | None = None):
        self.output_dir = output_dir
        self.assign = assign
        self.size_ms = size_ms
        self.bound_ms = bound_ms
        self.quarantine = quarantine
        self.score_version = score_version

    def path(self, name: str) -> str:
        return os.path.join(self.output_dir, name)

    def _carried_max(self, spark: SparkSession, batch_id: int):
        if not files.exists(spark, self.path("state")):
            return None
        prev = spark.read.parquet(self.path("state")).where(F.col("batch_id") < batch_id)
        return prev.agg(F.max("seen_max")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = sensor.with_validity(batch)
        if self.quarantine:
            bad = sensor._route(tagged, ["record_id", "arrival_ts", "raw_value"], False)
            _write(bad.withColumnRenamed("raw_value", "value").withColumn("batch_id", F.lit(batch_id)),
                   self.path("quarantine"), ["batch_id"])
        valid = sensor._route(tagged, ["record_id", "arrival_ts", "machine_id", "cycle", "pressure", "temperature",
                                       "speed", "event_time"], True)
        valid = valid.persist()
        carried = self._carried_max(spark, batch_id)
        with_max = lateness.max_before(valid, "event_time", "watermark_max")
        if carried is not None:
            with_max = with_max.withColumn("watermark_max", F.greatest(F.col("watermark_max"), F.lit(carried)))
        _write(valid.drop("arrival_ts").withColumn("batch_id", F.lit(batch_id)), self.path("dwd"), ["batch_id"])

        placed = self.assign(with_max)
        kept = placed.where(lateness.kept_in_window(self.bound_ms, "watermark_max")).drop("watermark_max")
        kept = kept.withColumn("hour", F.floor(F.col("window_start") / HOUR_MS)).withColumn("batch_id",
                                                                                             F.lit(batch_id))
        _write(kept, self.path("window_input"), ["hour", "batch_id"])

        touched = kept.select("machine_id", "window_start", "hour").distinct().persist()
        # the touched hours of one micro-batch are few; they prune the window-input scan to those partitions
        hours = [r["hour"] for r in touched.select("hour").distinct().collect()]
        if hours:
            history = spark.read.parquet(self.path("window_input")).where(
                F.col("hour").isin(hours) & (F.col("batch_id") <= batch_id))
            rows = history.join(touched, ["machine_id", "window_start", "hour"], "left_semi")
            grouped = rows.groupBy("machine_id", "window_start").agg(*windows.feature_aggs())
            feats = grouped.select("machine_id", "window_start",
                                   F.try_add("window_start", F.lit(self.size_ms).cast("bigint")).alias("window_end"),
                                   *FEATURE_TABLE_COLUMNS[3:])
            if self.score_version:
                feats = score_fallback(feats, self.score_version)
            _write(feats.withColumn("batch_id", F.lit(batch_id)), self.path("features"), ["batch_id"])
        touched.unpersist()

        seen = valid.agg(F.max("event_time")).first()[0]
        best = max([v for v in (seen, carried) if v is not None], default=None)
        state = spark.createDataFrame([(best, batch_id)], "seen_max bigint, batch_id bigint")
        _write(state, self.path("state"), ["batch_id"])
        valid.unpersist()

    def features(self, spark: SparkSession) -> DataFrame:
        """Current feature table: the latest recomputation of every window."""
        rows = spark.read.parquet(self.path("features"))
        cols = [c for c in rows.columns if c not in ("machine_id", "window_start", "batch_id")]
        latest = rows.groupBy("machine_id", "window_start").agg(
            F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("_l"))
        return latest.select("machine_id", "window_start", "_l.*")

    def detail(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("dwd")).drop("batch_id")


def sensor_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                  kafka_options: dict[str, str] | None = None) -> DataFrame:
    """The sensor topic as a stream of (record_id, arrival_ts, channel, value) from its earliest message.

    ``fmt='kafka'`` reads a Kafka topic (value as text, partition and offset as record id, broker timestamp as arrival),
    from its end with ``startingOffsets`` 'latest' in ``kafka_options``; otherwise a folder of files in delivery order."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(kafka_options or {})}
        raw = spark.readStream.format("kafka").options(**opts).load()
        # offsets count up within a partition of the topic, and repeat across partitions
        number = F.shiftleft(F.col("partition").cast("bigint"), 44) + F.col("offset")
        return raw.select(number.alias("record_id"), F.col("timestamp").alias("arrival_ts"),
                          F.lit("producer").alias("channel"), F.col("value").cast("string").alias("value"))
    schema = "record_id BIGINT, arrival_ts TIMESTAMP, channel STRING, value STRING"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(source)


def start(stream: DataFrame, job: WindowedFeatureStream, checkpoint: str, trigger: dict | None = None):
    """Start the query; Spark records progress in ``checkpoint`` so a restart resumes after the last batch."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def offline_warehouse(output_dir: str, size_ms: int = 30_000, bound_ms: int = 3_000) -> WindowedFeatureStream:
    """Clean detail table + 30 s tumbling features, late readings left out (bound 3 s)."""
    return WindowedFeatureStream(output_dir, tumbling_assign(size_ms), size_ms, bound_ms)


def online_inference(output_dir: str, size_ms: int = 30_000, slide_ms: int = 5_000, bound_ms: int = 10_000,
                     quarantine: bool = False, version: str = DEFAULT_MODEL_VERSION) -> WindowedFeatureStream:
    """Sliding 30 s / 5 s features scored by the fallback rule (bound 10 s); quarantine off by default."""
    return WindowedFeatureStream(output_dir, sliding_assign(size_ms, slide_ms), size_ms, bound_ms, quarantine,
                                 score_version=version)
