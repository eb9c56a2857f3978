"""Access to the input tables, stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sensor_feed", "engine_text_lines", "risk_predictions", "feature_snapshots", "alert_events",
          "alert_reviews", "maintenance_recommendations", "webhook_targets", "webhook_attempts",
          "model_registry_log", "model_scores")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Catalyst pushes later filters and column pruning into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
