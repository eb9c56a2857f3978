"""Notification routing, request bodies and the delivery log.

Routing compares an alert's risk rank with each target's minimum rank.  Rather than a theta join, each target is
expanded to the (at most five) alert ranks it accepts and joined to alerts on equality of rank: a plain equi-join
whose target side stays small (adaptive execution broadcasts it once measured).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.functions.exprs import blank, level_rank, norm_text

MAX_ERROR_CHARS = 1000
MAX_ATTEMPTS = 3


def channel_type(webhook_type) -> Column:
    """Normalised channel: blank -> GENERIC; WEWORK / WECHAT_WORK / QYWX -> WECOM; DING -> DINGTALK; else upper."""
    t = norm_text(webhook_type)
    return (F.when(blank(webhook_type), F.lit("GENERIC"))
            .when(t.isin("WEWORK", "WECHAT_WORK", "QYWX"), F.lit("WECOM"))
            .when(t == "DING", F.lit("DINGTALK")).otherwise(t))


def active_targets(targets: DataFrame) -> DataFrame:
    """Enabled targets with a non-blank URL, normalised channel and minimum level; the secret is never output."""
    usable = targets.where((F.col("enabled") == 1) & ~blank("webhook_url"))
    min_level = F.when(blank("min_risk_level"), F.lit("HIGH")).otherwise(norm_text("min_risk_level"))
    return usable.select("webhook_id", "name", channel_type("webhook_type").alias("channel"),
                         F.trim(F.col("webhook_url")).alias("url"), min_level.alias("min_risk_level"),
                         level_rank(min_level).cast("int").alias("min_rank"))


def route(alerts: DataFrame, targets: DataFrame) -> DataFrame:
    """(alert, target) pairs where the alert's rank reaches the target's minimum rank."""
    accepts = targets.select("webhook_id", "channel",
                             F.explode(F.sequence(F.col("min_rank"), F.lit(4))).alias("alert_rank"))
    ranked = alerts.select("alert_id", level_rank("risk_level").cast("int").alias("alert_rank"))
    return ranked.join(accepts, "alert_rank").select("alert_id", "webhook_id", "channel", "alert_rank")


def delivery_log(attempts: DataFrame, targets: DataFrame) -> DataFrame:
    """One send-log row per (alert, target) from its delivery attempts."""
    errcode = F.get_json_object(F.col("body"), "$.errcode")
    ok = (F.col("http_status").isNotNull() & (F.col("http_status") > 0) & (F.col("http_status") < 400)
          & (errcode.isNull() | (errcode.try_cast("double") == 0)))
    last_key = F.struct("attempt", "attempt_id")
    grouped = attempts.groupBy("alert_id", "webhook_id").agg(
        F.min_by(F.struct("attempt", "http_status"), F.when(ok, F.struct("attempt", "attempt_id"))).alias("_ok"),
        F.max_by(F.struct("http_status", "error", "body"), last_key).alias("_last"),
        F.max("attempted_at").alias("logged_at"))
    success = F.col("_ok").isNotNull()
    last_status = F.when(F.col("_last.http_status") > 0, F.col("_last.http_status"))
    error = F.substring(F.coalesce(F.col("_last.error"), F.col("_last.body"), F.lit("unknown")), 1, MAX_ERROR_CHARS)
    types = targets.select("webhook_id", channel_type("webhook_type").alias("webhook_type"))
    log = grouped.select(
        "alert_id", "webhook_id", F.when(success, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(success, F.col("_ok.attempt")).otherwise(F.lit(MAX_ATTEMPTS)).cast("int").alias("attempts"),
        F.when(success, F.col("_ok.http_status")).otherwise(last_status).cast("int").alias("http_status"),
        F.when(success, F.lit(None).cast("string")).otherwise(error).alias("error_message"), "logged_at")
    return log.join(types, "webhook_id", "left")


def config_list(targets: DataFrame) -> DataFrame:
    configured = (~blank("webhook_sign_secret")).cast("int")
    return targets.select("webhook_id", "name", "webhook_type", "webhook_url", "min_risk_level", "enabled",
                          configured.alias("sign_secret_configured"), "created_at", "updated_at")


def page(log: DataFrame, page_no: int = 0, size: int = 20) -> DataFrame:
    """Rows page*size+1 .. page*size+size of the log, newest first, with the total count on every row."""
    page_no = max(0, int(page_no))
    size = min(100, max(1, int(size)))
    order = [F.desc("logged_at"), F.asc("alert_id"), F.asc("webhook_id")]
    window = log.orderBy(*order).limit(page_no * size + size).offset(page_no * size)
    total = log.agg(F.count(F.lit(1)).alias("total"))
    return window.crossJoin(F.broadcast(total)).select("alert_id", "webhook_id", "status", "attempts",
                                                       "http_status", "logged_at", "total")


def _md_text(alerts_cols: dict[str, Column]) -> Column:
    def v(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("-"))

    def number(pattern: str, c: Column) -> Column:
        return F.when(c.isNotNull(), F.format_string(pattern, c)).otherwise("-")

    time = F.date_format(F.timestamp_millis(alerts_cols["event_time"]), "yyyy-MM-dd HH:mm:ss")
    return F.concat(F.lit("### Equipment alert\n"),
                    F.lit("- machine: "), v(alerts_cols["machine_id"]), F.lit("\n"),
                    F.lit("- level: "), v(alerts_cols["risk_level"]), F.lit("\n"),
                    F.lit("- type: "), v(alerts_cols["alert_type"]), F.lit("\n"),
                    F.lit("- probability: "), number("%.4f", alerts_cols["risk_probability"]),
                    F.lit("\n"),
                    F.lit("- rul: "), number("%.2f", alerts_cols["rul"]), F.lit("\n"),
                    F.lit("- model: "), v(alerts_cols["model_version"]), F.lit("\n"),
                    F.lit("- time: "), v(time), F.lit("\n"),
                    F.lit("- message: "), v(F.regexp_replace(alerts_cols["message"], "\r", "")))


def render_body(routed: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per-channel JSON body: WECOM markdown content, DINGTALK markdown title + text, others the alert itself.
    ``to_json`` escapes quotes and control characters."""
    a = alerts.select("alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type",
                      "message", "source", "status", "model_version")
    j = routed.join(a, "alert_id")
    cols = {c: F.col(c) for c in a.columns}
    text = _md_text(cols)
    title = F.concat(F.lit("Equipment alert "), F.coalesce(F.col("risk_level"), F.lit("-")))
    wecom = F.to_json(F.struct(F.lit("markdown").alias("msgtype"), F.struct(text.alias("content")).alias("markdown")))
    ding = F.to_json(F.struct(F.lit("markdown").alias("msgtype"),
                              F.struct(title.alias("title"), text.alias("text")).alias("markdown")))
    generic = F.to_json(F.struct(*[F.col(c) for c in a.columns]))
    body = F.when(F.col("channel") == "WECOM", wecom).when(F.col("channel") == "DINGTALK", ding).otherwise(generic)
    return j.select("alert_id", "webhook_id", "channel", body.alias("body"))
