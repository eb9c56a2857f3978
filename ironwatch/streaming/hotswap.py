"""Score a feature stream with whichever model the registry marks active, switching as soon as it changes.

Per micro-batch the registry table (a few rows) is replayed to its current state; the active model's signature
(version and artifact locations) is compared with the one in use, and the fitted classifier is loaded again only
when it changed.  Rows are scored in Spark; a batch without an active model uses the fallback rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironwatch.operators.ml import FittedClassifier, saved_at
from ironwatch.operators.scoring import fallback_probability, service_level
from ironwatch.plans.registry import replay_registry
from ironwatch.streaming.windowed import _write


class HotSwapScorer:
    def __init__(self, registry_log: str, output_dir: str, alert: float = 0.70, critical: float = 0.90):
        self.registry_log = registry_log
        self.output_dir = output_dir
        self.alert = alert
        self.critical = critical
        self.signature: str | None = None
        self.model: FittedClassifier | None = None
        self.version: str | None = None

    def _active(self, spark):
        reg = replay_registry(spark.read.parquet(self.registry_log)).where(F.col("status") == "ACTIVE")
        # the registry holds one row per model version; its single active row is read on the driver
        return reg.select("model_version", "model_uri", "threshold_uri", "feature_columns_uri", "metadata_uri",
                          "optional_pmml_uri").first()

    def refresh(self, spark) -> bool:
        """Reload the model when the active signature changed; True when a swap happened."""
        row = self._active(spark)
        sig = "|".join(str(v) for v in row) if row else None
        if sig == self.signature:
            return False
        self.signature = sig
        self.version = row["model_version"] if row else None
        uri = row["model_uri"] if row else None
        self.model = FittedClassifier.load(spark, uri) if uri and saved_at(spark, uri) else None
        return True

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.refresh(spark)
        if self.model is not None:
            scored = self.model.predict(batch).withColumnRenamed("p", "risk_probability") \
                .withColumn("model_version", F.lit(self.version))
        else:
            scored = batch.withColumn("risk_probability", fallback_probability()).withColumn(
                "model_version", F.lit(f"{self.version or 'none'}-fallback"))
        out = scored.select("feature_id", "machine_id", "window_end", "risk_probability",
                            (F.col("risk_probability") >= self.alert).cast("int").alias("risk_label"),
                            service_level(F.col("risk_probability"), self.alert, self.critical).alias("risk_level"),
                            "model_version", F.lit(self.signature).alias("signature"))
        _write(out.withColumn("batch_id", F.lit(batch_id)), self.output_dir, ["batch_id"])
