"""Model registry: replay registration requests into one row per model version with at most one ACTIVE model.

The replay is order-dependent but collapses to aggregates: a version's type and URIs come from its last request,
created_at from its first, deployed_at from its last ACTIVE request.  It is ACTIVE at the end exactly when its
last request was the globally last ACTIVE request; a version whose last request was ACTIVE but was superseded by
a later activation was demoted to READY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.functions.exprs import blank, norm_text
from ironwatch.sources.tables import read

URI_COLUMNS = ["model_uri", "threshold_uri", "feature_columns_uri", "metadata_uri", "optional_pmml_uri"]
REGISTRY_COLUMNS = ["model_version", "model_type", *URI_COLUMNS, "status", "deployed_at", "created_at"]


def replay_registry(requests: DataFrame) -> DataFrame:
    status = F.when(blank("status"), F.lit("READY")).otherwise(norm_text("status"))
    req = requests.withColumn("_status", status).withColumn("_k", F.struct("requested_at", "request_id"))
    per = req.groupBy("model_version").agg(
        F.max_by(F.struct("model_type", *URI_COLUMNS, "_status", "_k"), F.col("_k")).alias("_last"),
        F.min("requested_at").alias("created_at"),
        F.max(F.when(F.col("_status") == "ACTIVE", F.col("requested_at"))).alias("deployed_at"))
    last_active = req.where(F.col("_status") == "ACTIVE").agg(F.max("_k").alias("_global"))
    j = per.crossJoin(F.broadcast(last_active))
    final = (F.when((F.col("_last._status") == "ACTIVE") & (F.col("_last._k") == F.col("_global")), "ACTIVE")
             .when(F.col("_last._status") == "ACTIVE", "READY").otherwise(F.col("_last._status")))
    return j.select("model_version", "_last.model_type", *[f"_last.{c}" for c in URI_COLUMNS],
                    final.alias("status"), "deployed_at", "created_at")


def model_registry_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_registry(read(spark, tables_dir, "model_registry_log"))


def active_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = model_registry_state(spark, tables_dir).where(F.col("status") == "ACTIVE")
    return reg.orderBy(F.desc("deployed_at"), F.desc("created_at"), F.desc("model_version")).limit(1)


def models_by_status(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    reg = model_registry_state(spark, tables_dir)
    if status is not None:
        reg = reg.where(F.col("status") == status.strip().upper())
    # one row per registered version: numbering the registry in one partition is bounded by its size
    rank = F.row_number().over(Window.orderBy(F.desc("created_at"), F.asc("model_version"))).cast("int")
    return reg.withColumn("rank", rank).select("rank", "model_version", "model_type", "status", "deployed_at", "created_at")


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
MODEL_REGISTRY_STATE_SQL = """
WITH r AS (SELECT *, CASE WHEN status IS NULL OR trim(status) = '' THEN 'READY' ELSE upper(trim(status)) END AS st
           FROM model_registry_log),
o AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY requested_at DESC, request_id DESC) AS rl,
             row_number() OVER (ORDER BY CASE WHEN st = 'ACTIVE' THEN 0 ELSE 1 END, requested_at DESC,
                                request_id DESC) AS ga
      FROM r),
f AS (SELECT model_version, min(requested_at) AS created_at,
             max(CASE WHEN st = 'ACTIVE' THEN requested_at END) AS deployed_at FROM r GROUP BY model_version)
SELECT o.model_version, o.model_type, o.model_uri, o.threshold_uri, o.feature_columns_uri, o.metadata_uri,
       o.optional_pmml_uri,
       CASE WHEN o.st = 'ACTIVE' AND o.ga = 1 THEN 'ACTIVE' WHEN o.st = 'ACTIVE' THEN 'READY' ELSE o.st END AS status,
       f.deployed_at, f.created_at
FROM o JOIN f USING (model_version) WHERE o.rl = 1
"""

ACTIVE_MODEL_SQL = f"""
SELECT * FROM ({MODEL_REGISTRY_STATE_SQL}) s WHERE status = 'ACTIVE'
ORDER BY deployed_at DESC, created_at DESC, model_version DESC LIMIT 1
"""

MODELS_BY_STATUS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, model_version) AS INTEGER) AS rank, model_version,
       model_type, status, deployed_at, created_at
FROM ({MODEL_REGISTRY_STATE_SQL}) s
"""
