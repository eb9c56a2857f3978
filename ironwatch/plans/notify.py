"""Notification jobs: active targets, routing, request bodies and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import notify, targets
from ironwatch.plans import state
from ironwatch.sources.tables import read


def webhook_targets_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notify.active_targets(read(spark, tables_dir, "webhook_targets"))


def webhook_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notify.route(state.alert_upsert(spark, tables_dir), webhook_targets_active(spark, tables_dir))


def webhook_delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = notify.delivery_log(read(spark, tables_dir, "webhook_attempts"), read(spark, tables_dir, "webhook_targets"))
    return log.select("alert_id", "webhook_id", "webhook_type", "status", "attempts", "http_status", "error_message")


def webhook_config_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notify.config_list(read(spark, tables_dir, "webhook_targets"))


def apply_target_requests(requests: DataFrame, stored: DataFrame | None = None, output_dir: str | None = None
                          ) -> DataFrame:
    """Apply requests to add, change and delete notification targets to the ``stored`` ones, and return what became of each
    request.  With ``output_dir``, the new table of targets is written there, secrets included."""
    table, outcome = targets.replay(requests, stored)
    if output_dir:
        table.write.parquet(output_dir)
    return outcome


def delivery_log_page(spark: SparkSession, tables_dir: str, page: int = 0, size: int = 20) -> DataFrame:
    log = notify.delivery_log(read(spark, tables_dir, "webhook_attempts"), read(spark, tables_dir, "webhook_targets"))
    return notify.page(log, page, size)


def webhook_body_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notify.render_body(webhook_route(spark, tables_dir), state.alert_upsert(spark, tables_dir))


def webhook_notify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed alerts with their rendered body and delivery outcome; pairs without attempts yet are PENDING.
    HTTP delivery itself is outside the data path: the attempts table records it."""
    bodies = webhook_body_render(spark, tables_dir)
    log = notify.delivery_log(read(spark, tables_dir, "webhook_attempts"), read(spark, tables_dir, "webhook_targets"))
    j = bodies.join(log.drop("webhook_type"), ["alert_id", "webhook_id"], "left")
    return j.select("alert_id", "webhook_id", "channel", "body", F.coalesce("status", F.lit("PENDING")).alias("status"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), "http_status", "error_message")


def write_delivery_log(log: DataFrame, path: str) -> None:
    """Append the send log table."""
    log.write.mode("append").parquet(path)


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
_CHANNEL = """CASE WHEN webhook_type IS NULL OR trim(webhook_type) = '' THEN 'GENERIC'
       WHEN upper(trim(webhook_type)) IN ('WEWORK', 'WECHAT_WORK', 'QYWX') THEN 'WECOM'
       WHEN upper(trim(webhook_type)) = 'DING' THEN 'DINGTALK' ELSE upper(trim(webhook_type)) END"""


def _rank(x: str) -> str:
    return (f"CASE upper(trim({x})) WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 "
            f"WHEN 'LOW' THEN 1 ELSE 0 END")


WEBHOOK_TARGETS_ACTIVE_SQL = f"""
WITH t AS (SELECT *, CASE WHEN min_risk_level IS NULL OR trim(min_risk_level) = '' THEN 'HIGH'
                          ELSE upper(trim(min_risk_level)) END AS lvl
           FROM webhook_targets WHERE enabled = 1 AND webhook_url IS NOT NULL AND trim(webhook_url) <> '')
SELECT webhook_id, name, {_CHANNEL} AS channel, trim(webhook_url) AS url, lvl AS min_risk_level,
       CAST({_rank('lvl')} AS INTEGER) AS min_rank
FROM t
"""

WEBHOOK_ROUTE_SQL = f"""
WITH a AS ({state.ALERT_UPSERT_SQL}), t AS ({WEBHOOK_TARGETS_ACTIVE_SQL})
SELECT a.alert_id, t.webhook_id, t.channel, CAST({_rank('a.risk_level')} AS INTEGER) AS alert_rank
FROM a JOIN t ON {_rank('a.risk_level')} >= t.min_rank
"""

WEBHOOK_DELIVERY_LOG_SQL = f"""
WITH x AS (
  SELECT *, http_status IS NOT NULL AND http_status > 0 AND http_status < 400
            AND (json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.errcode') IS NULL
                 OR TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.errcode') AS DOUBLE) = 0)
            AS ok,
         row_number() OVER (PARTITION BY alert_id, webhook_id ORDER BY attempt DESC, attempt_id DESC) AS rl
  FROM webhook_attempts),
s AS (SELECT alert_id, webhook_id, min(attempt) AS a FROM x WHERE ok GROUP BY alert_id, webhook_id),
sa AS (SELECT x.alert_id, x.webhook_id, x.attempt, max(x.http_status) AS http_status
       FROM x JOIN s ON x.alert_id = s.alert_id AND x.webhook_id = s.webhook_id AND x.attempt = s.a AND x.ok
       GROUP BY 1, 2, 3),
l AS (SELECT * FROM x WHERE rl = 1),
t AS (SELECT webhook_id, {_CHANNEL} AS webhook_type FROM webhook_targets)
SELECT l.alert_id, l.webhook_id, t.webhook_type,
       CASE WHEN sa.attempt IS NOT NULL THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CAST(coalesce(sa.attempt, 3) AS INTEGER) AS attempts,
       CAST(CASE WHEN sa.attempt IS NOT NULL THEN sa.http_status WHEN l.http_status > 0 THEN l.http_status END
            AS INTEGER) AS http_status,
       CASE WHEN sa.attempt IS NULL THEN left(coalesce(l.error, l.body, 'unknown'), 1000) END AS error_message
FROM l LEFT JOIN sa ON sa.alert_id = l.alert_id AND sa.webhook_id = l.webhook_id
       LEFT JOIN t ON t.webhook_id = l.webhook_id
"""

WEBHOOK_CONFIG_LIST_SQL = """
SELECT webhook_id, name, webhook_type, webhook_url, min_risk_level, enabled,
       CASE WHEN webhook_sign_secret IS NOT NULL AND trim(webhook_sign_secret) <> '' THEN 1 ELSE 0 END
         AS sign_secret_configured, created_at, updated_at
FROM webhook_targets
"""
