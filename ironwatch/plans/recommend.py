"""Maintenance recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironwatch.operators import recommend as rec
from ironwatch.plans import state
from ironwatch.sources.tables import read


def case_library_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.case_library(read(spark, tables_dir, "maintenance_recommendations"),
                            state.alert_upsert(spark, tables_dir))


def nearest_case_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    matched = rec.nearest_case(state.alert_upsert(spark, tables_dir), case_library_build(spark, tables_dir))
    return matched.select("alert_id", "similar_case_id", "distance", "score", "work_order_priority")


def recommend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the recommendation stream: one recommendation per alert in its final state, against the case
    library built once from the history."""
    return rec.recommend(state.alert_upsert(spark, tables_dir), case_library_build(spark, tables_dir))


def cosine_case_topn(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return rec.cosine_topn(state.alert_upsert(spark, tables_dir), case_library_build(spark, tables_dir), n)


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
CASE_LIBRARY_BUILD_SQL = f"""
WITH a AS ({state.ALERT_UPSERT_SQL}),
r AS (SELECT * FROM maintenance_recommendations ORDER BY created_at DESC, recommendation_id DESC LIMIT 200),
j AS (SELECT r.created_at, r.recommendation_id, a.alert_id, a.risk_probability, a.rul, a.risk_level, a.alert_type
      FROM r JOIN a ON a.alert_id = r.alert_id)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, recommendation_id DESC) AS INTEGER) AS case_rank,
       alert_id AS case_id, coalesce(risk_probability, 0.0) AS risk_probability, coalesce(rul, 0.0) AS rul,
       risk_level, alert_type
FROM j
"""

NEAREST_CASE_MATCH_SQL = f"""
WITH a AS ({state.ALERT_UPSERT_SQL}), c AS ({CASE_LIBRARY_BUILD_SQL}),
d AS (SELECT a.alert_id, a.risk_probability AS ap, a.rul AS ar, a.risk_level AS al, c.case_id, c.case_rank,
             abs(coalesce(a.risk_probability, 0.0) - c.risk_probability)
             + least(abs(coalesce(a.rul, 999.0) - c.rul) / 120.0, 1.0)
             + CASE WHEN coalesce(upper(a.risk_level) = upper(c.risk_level), false) THEN 0.0 ELSE 0.25 END
             + CASE WHEN coalesce(upper(a.alert_type) = upper(c.alert_type), false) THEN 0.0 ELSE 0.2 END AS distance
      FROM a, c),
b AS (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY distance, case_rank) AS rn FROM d)
SELECT alert_id, case_id AS similar_case_id, distance,
       floor((0.5 * least(1.0, greatest(0.0, coalesce(ap, 0.0)))
              + 0.3 * (1 - least(greatest(coalesce(ar, 120.0), 0.0) / 120.0, 1.0))
              + 0.2 / (1 + distance)) * 10000 + 0.5) / 10000 AS score,
       CASE upper(al) WHEN 'CRITICAL' THEN 'P0' WHEN 'HIGH' THEN 'P1' WHEN 'MEDIUM' THEN 'P2' ELSE 'P3' END
         AS work_order_priority
FROM b WHERE rn = 1
"""
