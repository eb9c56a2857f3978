"""Keyed "latest wins" merges that turn message logs into current-state tables.

Each sink of the online system upserts by a key: some columns are frozen at the first delivery, the rest are
replaced by the last.  As a Spark job this is one aggregation per key: ``min_by`` over the delivery order picks the
first delivery's frozen columns and ``max_by`` the last delivery's mutable ones (nulls included).  Both are
partial-mergeable, so merging the log in any split into batches, in any order, gives the same table, and a replay of
the same messages changes nothing.  A stored table keeps the delivery order of both rows for the next merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.schemas import WINDOW_FEATURES


@dataclass(frozen=True)
class KeyedMerge:
    """How messages with the same ``keys`` become one row: ``frozen`` columns from the first delivery, ``mutable`` ones
    from the last, by ``order``.  ``created`` and ``updated`` name columns for the value of ``order[0]`` in those two.
    Rows with a null key are never merged if ``own`` names a column that tells them apart."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    frozen: tuple[str, ...]
    mutable: tuple[str, ...]
    columns: tuple[str, ...]
    created: str | None = "created_at"
    updated: str | None = "updated_at"
    own: str | None = None

    def rows(self, log: DataFrame) -> DataFrame:
        """Messages as rows of the stored table, each the first and the last delivery of its key so far."""
        delivery = F.struct(*self.order)
        own = F.when(F.greatest(*[F.col(k).isNull() for k in self.keys], F.lit(False)), F.col(self.own)) if self.own \
            else F.lit(None).cast("bigint")
        times = [F.col(self.order[0]).alias(c) for c in (self.created, self.updated) if c]
        return log.select(*self.keys, own.alias("_own"), *self.frozen, *self.mutable, *times,
                          delivery.alias("_first"), delivery.alias("_last"))

    def combine(self, rows: DataFrame) -> DataFrame:
        """One row for each key, from rows of the stored table."""
        first = F.struct(*self.frozen, *([self.created] if self.created else []), "_first")
        last = F.struct(*self.mutable, *([self.updated] if self.updated else []), "_last")
        merged = rows.groupBy(*self.keys, "_own").agg(F.min_by(first, "_first").alias("_f"),
                                                      F.max_by(last, "_last").alias("_l"))
        return merged.select(*self.keys, "_own", "_f.*", "_l.*")

    def table(self, rows: DataFrame) -> DataFrame:
        """The columns of the table that readers see."""
        return rows.select(*self.columns)

    def merge(self, log: DataFrame) -> DataFrame:
        return self.table(self.combine(self.rows(log)))


def _prediction_merge() -> KeyedMerge:
    frozen = ("machine_id", "window_start", "window_end", "cycle_start", "cycle_end")
    mutable = ("rul", "risk_probability", "risk_label", "risk_level", "model_version", "event_time", "sample_count",
               *WINDOW_FEATURES)
    return KeyedMerge(("prediction_id",), ("received_at", "msg_id"), frozen, mutable,
                      ("prediction_id", *frozen, *mutable, "created_at", "updated_at"))


def _snapshot_merge() -> KeyedMerge:
    frozen = ("machine_id", "window_start", "window_end")
    mutable = ("sample_count", "cycle_start", "cycle_end", *WINDOW_FEATURES, "event_time")
    return KeyedMerge(("feature_id",), ("created_at", "event_time", "sample_count"), frozen, mutable,
                      ("feature_id", *frozen, *mutable, "created_at", "updated_at"))


#: Window identity from the first delivery, scores and features from the last.
PREDICTIONS = _prediction_merge()
#: Window identity from the first write, features and counts from the last.
SNAPSHOTS = _snapshot_merge()
#: Identity from the first delivery; score, level, message and status from the last, so a re-emitted alert reopens.
ALERTS = KeyedMerge(
    ("alert_id",), ("created_at", "message", "risk_probability"),
    ("machine_id", "event_time", "alert_type", "source", "model_version"),
    ("risk_probability", "rul", "risk_level", "message", "status"),
    ("alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type", "message", "source",
     "status", "model_version", "created_at", "updated_at"))
#: A recommendation is the same if alert, machine, action and similar case are; a missing case never matches another.
RECOMMENDATIONS = KeyedMerge(
    ("alert_id", "machine_id", "action", "similar_case_id"), ("created_at", "recommendation_id"),
    ("recommendation_id",), ("spare_parts", "work_order_priority", "score"),
    ("recommendation_id", "alert_id", "machine_id", "action", "spare_parts", "work_order_priority", "similar_case_id",
     "score", "created_at", "updated_at"), own="recommendation_id")


def merge_review_feedback(reviews: DataFrame) -> DataFrame:
    """Latest review per alert as its label-feedback row; a missing client time becomes the review time."""
    usable = reviews.where(F.col("alert_id").isNotNull() & (F.trim(F.col("alert_id")) != ""))
    event_time = F.coalesce(F.col("event_time"), F.floor(F.unix_micros("reviewed_at") / 1000).cast("bigint"))
    latest = F.max_by(F.struct(F.col("review_label"), F.col("reviewer"), F.col("review_comment"),
                               event_time.alias("event_time")), F.struct("reviewed_at", "review_id"))
    return (usable.groupBy("alert_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("review_count"))
            .select("alert_id", "_l.*", "review_count"))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, projected to ``cols`` (the latest-state cache)."""
    key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), key).alias("_l"))
    return picked.select(*keys, "_l.*")
