"""One continuous run from raw sensor messages to alerts, recommendations and the notification targets they reach.

A reading can only change windows that are still open: those whose end the event time seen so far has not passed by more
than the lateness bound.  After each micro-batch the job keeps the readings of open windows and, for each machine, its
last closed prediction, which the next one may follow.  The next batch needs nothing else, so what it reads does not
grow with the history; tables are bucketed by hour, and only the hours of open windows are merged again.

The state of a batch is written to a new folder, and a small file that names it ends the batch.  A batch repeated after
a failure starts from the same state and merges the same rows, so restarts lose and double nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.functions.exprs import level_rank
from ironwatch.operators import alerts as rules
from ironwatch.operators import lateness, notify, recommend, windows
from ironwatch.operators.scoring import DEFAULT_MODEL_VERSION, score_fallback
from ironwatch.operators.upsert import KeyedMerge
from ironwatch.schemas import ALERT_COLUMNS, FEATURE_TABLE_COLUMNS
from ironwatch.sources import files, messages, sensor
from ironwatch.sources.keyed_table import KeyedTable

HOUR_MS = 3_600_000
_READING = ["record_id", "arrival_ts", "machine_id", "cycle", "pressure", "temperature", "speed", "event_time"]
_SCORES = ["rul", "risk_probability", "risk_label", "risk_level", "model_version"]
_NEIGHBOUR = ["machine_id", "window_end", "prediction_id", *_SCORES]
_ALERT = [c for c in ALERT_COLUMNS if c != "message"]
PREDICTION = ("prediction_id", *FEATURE_TABLE_COLUMNS, *_SCORES)


def _latest(key: str, columns: tuple[str, ...], order: tuple[str, ...] = ("batch_id",)) -> KeyedMerge:
    """The row of the last batch replaces earlier ones."""
    others = tuple(c for c in columns if c != key)
    return KeyedMerge((key,), order, (), others, columns, created=None, updated=None)


class ConditionMonitor:
    """The job with its state and tables under ``output_dir``.  ``targets`` are the notification endpoints."""

    def __init__(self, spark: SparkSession, output_dir: str, targets: DataFrame, quarantine: bool = False,
                 size_ms: int = 30_000, slide_ms: int = 5_000, bound_ms: int = 10_000,
                 version: str = DEFAULT_MODEL_VERSION):
        self.spark, self.output_dir, self.targets, self.quarantine = spark, output_dir.rstrip("/"), targets, quarantine
        self.size_ms, self.slide_ms, self.bound_ms, self.version = size_ms, slide_ms, bound_ms, version
        hour = F.coalesce(F.floor(F.col("window_end") / HOUR_MS), F.lit(-1))
        table = lambda name, merge, bucket=None: KeyedTable(spark, self.path(name), merge, bucket)
        self.predictions = table("predictions", _latest("prediction_id", PREDICTION), hour)
        self.snapshots = table("snapshots", _latest("feature_id", ("feature_id", *FEATURE_TABLE_COLUMNS)), hour)
        self.window_alerts = table("alerts", _latest("prediction_id", ("prediction_id", "window_end", "alerts")), hour)
        self.latest_risk = table("latest_risk", _latest(
            "machine_id", ("machine_id", "prediction_id", "window_end", *_SCORES), ("window_end", "batch_id")))
        self.recommendations = table("recommendations", _latest(
            "alert_id", ("alert_id", "machine_id", "event_time", "action", "spare_parts", "work_order_priority",
                         "similar_case_id", "score")), F.coalesce(F.floor(F.col("event_time") / HOUR_MS), F.lit(-1)))

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def _state(self, batch_id: int) -> dict | None:
        name = self.path(f"state/{batch_id}.json")
        return json.loads(files.read_text(self.spark, name)) if files.exists(self.spark, name) else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of messages (``record_id``, ``arrival_ts``, ``channel``, ``value``)."""
        if self._state(batch_id):
            return  # the run stopped after the batch was complete, but before Spark noted it
        before = self._state(batch_id - 1) or {"folder": None, "seen": None}
        tagged = sensor.with_validity(batch).persist()
        readings = self._with_watermark(tagged, before["seen"])
        if before["folder"]:
            readings = readings.unionByName(self.spark.read.parquet(f"{before['folder']}/readings"))
        readings = readings.persist()
        scored = self._score(readings, before["seen"]).persist()
        neighbours = scored.select(*_NEIGHBOUR)
        if before["folder"]:
            neighbours = neighbours.unionByName(self.spark.read.parquet(f"{before['folder']}/closed"))

        self._write_tables(scored, neighbours, tagged, batch_id)
        if self.quarantine:
            invalid = sensor._route(tagged, ["record_id", "arrival_ts", "raw_value"], False)
            invalid.withColumnRenamed("raw_value", "value").write.mode("overwrite").parquet(
                self.path(f"quarantine/batch_id={batch_id}"))
        self._write_state(readings, neighbours, before["seen"], batch_id)
        for frame in (scored, readings, tagged):
            frame.unpersist()

    def _with_watermark(self, tagged: DataFrame, seen: int | None) -> DataFrame:
        """Valid readings with the largest event time delivered before each."""
        found = lateness.max_before(sensor._route(tagged, _READING, True), "event_time", "watermark")
        return found.withColumn("watermark", F.greatest("watermark", F.lit(seen).cast("bigint")))

    def _open(self, seen: int | None):
        """Windows that a reading delivered after event time ``seen`` can still enter."""
        return F.lit(True) if seen is None else F.col("window_end").isNull() | (F.col("window_end") > seen - self.bound_ms)

    def _score(self, readings: DataFrame, seen: int | None) -> DataFrame:
        """Predictions of all windows that were open before the batch, from all their readings."""
        placed = windows.assign_sliding_windows(readings, self.size_ms, self.slide_ms)
        kept = placed.where(self._open(seen) & lateness.kept_in_window(self.bound_ms, "watermark"))
        features = kept.groupBy("machine_id", "window_start", "window_end").agg(*windows.feature_aggs())
        return score_fallback(features, self.version).select(*PREDICTION)

    def _write_tables(self, scored: DataFrame, neighbours: DataFrame, tagged: DataFrame, batch_id: int) -> None:
        # other machines have the same readings as after the last batch, and so the same rows
        active = tagged.where("is_valid").select("machine_id").distinct()
        changed = scored.join(active, "machine_id", "left_semi").withColumn("batch_id", F.lit(batch_id))
        self.predictions.upsert(changed)
        self.snapshots.upsert(changed.withColumn("feature_id", F.concat_ws("-", "machine_id", "window_end")))
        newest = F.max_by(F.struct("prediction_id", "window_end", *_SCORES), F.coalesce("window_end", F.lit(2**63 - 1)))
        self.latest_risk.upsert(changed.groupBy("machine_id", "batch_id").agg(newest.alias("_n"))
                                .select("machine_id", "batch_id", "_n.*"))

        single = rules.threshold_alerts(changed).unionByName(rules.feature_alerts(changed)).select(*_ALERT)
        pairs = rules.consecutive_alerts(neighbours.join(active, "machine_id", "left_semi")).select(*_ALERT)
        found = single.unionByName(pairs).persist()
        of_window = found.groupBy("machine_id", F.col("event_time").alias("window_end")) \
            .agg(F.sort_array(F.collect_list(F.struct(*_ALERT))).alias("alerts"))  # six rules at most
        # windows without alerts are written too, as they may have had some before
        self.window_alerts.upsert(changed.select("machine_id", "window_end", "prediction_id", "batch_id")
                                  .join(of_window, ["machine_id", "window_end"], "left"))

        topic = self.path(f"messages/alerts/{uuid.uuid4().hex}")
        messages.publish(messages.as_messages(changed.drop("batch_id"), "prediction_id", batch_id),
                         self.path("messages/predictions"))
        messages.publish(messages.as_messages(found, "alert_id", batch_id), topic)
        self._recommend(self.spark.read.schema("message_id string, key string, value string").parquet(topic), batch_id)
        found.unpersist()

    def _recommend(self, alert_messages: DataFrame, batch_id: int) -> None:
        """One recommendation for each alert message."""
        read = messages.read_objects(messages.once(alert_messages), messages.ALERT_FIELDS, "alert_id")
        alerts = read.where("accepted").drop("message_id", "key", "value", "accepted")
        advice = recommend.recommend(alerts, recommend.default_library(self.spark))
        self.recommendations.upsert(advice.join(alerts.select("alert_id", "event_time"), "alert_id")
                                    .withColumn("batch_id", F.lit(batch_id)))

    def _write_state(self, readings: DataFrame, neighbours: DataFrame, seen: int | None, batch_id: int) -> None:
        latest = readings.agg(F.max("event_time")).first()[0]
        seen = max((v for v in (seen, latest) if v is not None), default=None)
        folder = self.path(f"state/{batch_id}-{uuid.uuid4().hex}")
        last_start = F.col("event_time") - F.pmod(F.col("event_time"), F.lit(self.slide_ms))
        ends = readings.withColumn("window_end", F.try_add(last_start, F.lit(self.size_ms).cast("bigint")))
        ends.where(self._open(seen)).drop("window_end").write.parquet(f"{folder}/readings")
        closed = neighbours.where(~self._open(seen)).groupBy("machine_id").agg(
            F.max_by(F.struct(*_NEIGHBOUR[1:]), F.struct("window_end", "prediction_id")).alias("_l"))
        closed.select("machine_id", "_l.*").write.parquet(f"{folder}/closed")
        files.write_once(self.spark, self.path(f"state/{batch_id}.json"), json.dumps({"folder": folder, "seen": seen}))

    def alerts(self) -> DataFrame:
        """Current alerts with their work-order priority and the number of targets that are notified."""
        rows = self.window_alerts.read().select(F.inline("alerts"))
        targets = notify.active_targets(self.targets)
        ranks = self.spark.range(5).select(F.col("id").cast("int").alias("_rank")) \
            .join(targets.select("min_rank"), F.col("_rank") >= F.col("min_rank"), "left") \
            .groupBy("_rank").agg(F.count("min_rank").cast("int").alias("notified_targets"))  # five rows
        return rows.withColumn("_rank", level_rank("risk_level").cast("int")).join(F.broadcast(ranks), "_rank").select(
            "alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type", "model_version",
            recommend.priority(F.col("risk_level")).alias("work_order_priority"), "notified_targets")

    def advice(self) -> DataFrame:
        """The recommendation for each current alert."""
        return self.recommendations.read().join(self.alerts().select("alert_id"), "alert_id", "left_semi")
