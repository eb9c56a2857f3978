"""Alert rules over current predictions.

* threshold: every prediction labelled at risk;
* feature anomalies: rising temperature, speed and pressure fluctuation, and a composite when the model agrees;
* consecutive pattern: two directly successive at-risk predictions of a machine less than two minutes apart;
* multi-window rules: three successive windows over a threshold, sudden pressure-spread jumps, falling life.

Sequence rules look at the rows before each prediction of a machine, by (window_end, prediction_id), in blocks of time,
so a busy machine is spread over many tasks.
When several predictions (model versions) give the same alert id, the smaller prediction_id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.functions.exprs import zero_if_null
from ironwatch.operators.sequences import with_previous

ALERT_OUT = ["alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type",
             "message", "source", "status", "model_version"]

TEMPERATURE_RISE_MIN_AVG = 80.0
SPEED_STD_LIMIT = 5.0
PRESSURE_STD_LIMIT = 5.0
CONSECUTIVE_WITHIN_MS = 120_000


def _one_per_id(alerts: DataFrame, cols: list[str]) -> DataFrame:
    """Keep, per alert_id, the row from the smallest prediction_id."""
    picked = alerts.groupBy("alert_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != "alert_id"]), F.col("prediction_id")).alias("_a"))
    return picked.select("alert_id", "_a.*")


def threshold_alerts(pred: DataFrame) -> DataFrame:
    """RISK_THRESHOLD alert for every prediction with a non-null, non-zero label."""
    flagged = pred.where(F.col("risk_label").isNotNull() & (F.col("risk_label") != 0))
    def num(c: str, pattern: str) -> Column:
        return F.coalesce(F.when(F.col(c).isNotNull(), F.format_string(pattern, F.col(c))), F.lit("null"))

    message = F.concat(F.lit("Device "), F.col("machine_id").cast("string"), F.lit(" risk="),
                       F.coalesce(F.col("risk_level"), F.lit("null")), F.lit(" probability="),
                       num("risk_probability", "%.4f"), F.lit(" rul="), num("rul", "%.2f"))
    out = flagged.select(
        "prediction_id",
        F.concat(F.lit("threshold-"), F.col("machine_id").cast("string"), F.lit("-"),
                 F.col("window_end").cast("string")).alias("alert_id"),
        "machine_id", F.col("window_end").alias("event_time"), "risk_probability", "rul", "risk_level",
        F.lit("RISK_THRESHOLD").alias("alert_type"), message.alias("message"),
        F.lit("ONLINE_INFERENCE").alias("source"), F.lit("OPEN").alias("status"), "model_version")
    return _one_per_id(out, ALERT_OUT)


def feature_alerts(pred: DataFrame) -> DataFrame:
    """0..4 alerts per prediction from window features, as one ``explode`` over the fired rules."""
    temp = (zero_if_null("temperature_trend") > 0) & (zero_if_null("temperature_avg") >= TEMPERATURE_RISE_MIN_AVG)
    speed = zero_if_null("speed_std") >= SPEED_STD_LIMIT
    pressure = zero_if_null("pressure_std") >= PRESSURE_STD_LIMIT
    m = F.col("machine_id").cast("string")
    fired_names = F.concat_ws(",", F.when(temp, F.lit("TEMPERATURE_RISING")), F.when(speed, F.lit("SPEED_FLUCTUATION")),
                              F.when(pressure, F.lit("PRESSURE_FLUCTUATION")))

    def rule(fires: Column, kind: str, level: str, text: Column) -> Column:
        return F.when(fires, F.struct(F.lit(kind).alias("alert_type"), F.lit(level).alias("risk_level"),
                                      text.alias("message")))

    rules = F.array(
        rule(temp, "TEMPERATURE_RISING", "MEDIUM",
             F.concat(F.lit("Device "), m, F.lit(" temperature rising in a hot window"))),
        rule(speed, "SPEED_FLUCTUATION", "MEDIUM", F.concat(F.lit("Device "), m, F.lit(" speed fluctuation"))),
        rule(pressure, "PRESSURE_FLUCTUATION", "MEDIUM",
             F.concat(F.lit("Device "), m, F.lit(" pressure fluctuation"))),
        rule((F.col("risk_label") == 1) & (temp | speed | pressure), "COMPOSITE_CRITICAL_RISK", "CRITICAL",
             F.concat(F.lit("Device "), m, F.lit(" composite critical risk: "), fired_names)))
    exploded = pred.select("*", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("_r"))
    out = exploded.select(
        "prediction_id",
        F.concat(F.lit("feature-"), F.lower(F.col("_r.alert_type")), F.lit("-"), m, F.lit("-"),
                 F.col("window_end").cast("string")).alias("alert_id"),
        "machine_id", F.col("window_end").alias("event_time"), "risk_probability", "rul",
        F.col("_r.risk_level").alias("risk_level"), F.col("_r.alert_type").alias("alert_type"),
        F.col("_r.message").alias("message"), F.lit("ONLINE_INFERENCE").alias("source"),
        F.lit("OPEN").alias("status"), "model_version")
    return _one_per_id(out, ALERT_OUT)


def consecutive_alerts(pred: DataFrame, within_ms: int = CONSECUTIVE_WITHIN_MS) -> DataFrame:
    """Pattern alert for every pair of neighbouring predictions both at risk and less than ``within_ms`` apart."""
    known = pred.select("machine_id", "window_end", "prediction_id", "risk_label", "risk_probability", "rul",
                        "risk_level", "model_version")
    pairs = with_previous(known, ["risk_label", "window_end", "risk_probability", "rul"]).where(
        (F.col("risk_label") == 1) & (F.col("_p1.risk_label") == 1)
        & (F.col("window_end") - F.col("_p1.window_end") < within_ms))
    cols = ["alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type", "source",
            "status", "model_version"]
    out = pairs.select(
        "prediction_id",
        F.concat(F.lit("cep-consecutive-"), F.col("machine_id").cast("string"), F.lit("-"),
                 F.col("window_end").cast("string")).alias("alert_id"),
        "machine_id", F.col("window_end").alias("event_time"),
        F.greatest("risk_probability", "_p1.risk_probability").alias("risk_probability"),
        F.least("rul", "_p1.rul").alias("rul"), "risk_level",
        F.lit("CEP_CONSECUTIVE_HIGH_RISK").alias("alert_type"), F.lit("FLINK_CEP").alias("source"),
        F.lit("OPEN").alias("status"), "model_version")
    return _one_per_id(out, cols)


def all_alerts(pred: DataFrame) -> DataFrame:
    """Union of the three alert kinds (their id prefixes never collide)."""
    cols = ["alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type", "source",
            "status", "model_version"]
    return (threshold_alerts(pred).select(*cols).unionByName(feature_alerts(pred).select(*cols))
            .unionByName(consecutive_alerts(pred).select(*cols)))


_RUN_COLS = ["alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type"]


def _run_of_three(pred: DataFrame, cond: Column, kind: str, slug: str, level: str) -> DataFrame:
    flagged = pred.select("machine_id", "window_end", "prediction_id", "risk_probability", "rul",
                          F.coalesce(cond, F.lit(False)).alias("_hit"))
    hits = with_previous(flagged, ["_hit"], 2).where(F.col("_hit") & F.col("_p1._hit") & F.col("_p2._hit"))
    return hits.select(
        F.concat(F.lit(f"feature-{slug}-"), F.col("machine_id").cast("string"), F.lit("-"),
                 F.col("window_end").cast("string")).alias("alert_id"),
        "machine_id", F.col("window_end").alias("event_time"), "risk_probability", "rul",
        F.lit(level).alias("risk_level"), F.lit(kind).alias("alert_type"), "prediction_id")


def speed_fluctuation_3x(pred: DataFrame, limit: float = SPEED_STD_LIMIT) -> DataFrame:
    """HIGH alert when speed deviation is at or over ``limit`` in three successive windows of a machine."""
    hits = _run_of_three(pred, zero_if_null("speed_std") >= limit, "SPEED_FLUCTUATION_3X", "speed_3x", "HIGH")
    return _one_per_id(hits, _RUN_COLS)


def temperature_rise_3x(pred: DataFrame) -> DataFrame:
    """MEDIUM alert when the temperature trend is positive in three successive windows of a machine."""
    hits = _run_of_three(pred, zero_if_null("temperature_trend") > 0, "TEMPERATURE_RISING_3X", "temperature_3x",
                         "MEDIUM")
    return _one_per_id(hits, _RUN_COLS)


def pressure_jump(pred: DataFrame, ratio: float = 2.0, min_std: float = 1.0) -> DataFrame:
    """MEDIUM alert when a machine's pressure deviation at least ``ratio``-folds from its previous window and
    reaches ``min_std``."""
    spread = pred.select("machine_id", "window_end", "prediction_id", "risk_probability", "rul",
                         zero_if_null("pressure_std").alias("_std"))
    hits = with_previous(spread, ["_std"]).where(
        (F.col("_std") >= min_std) & (F.col("_std") >= F.col("_p1._std") * ratio))
    out = hits.select(
        F.concat(F.lit("feature-pressure_jump-"), F.col("machine_id").cast("string"), F.lit("-"),
                 F.col("window_end").cast("string")).alias("alert_id"),
        "machine_id", F.col("window_end").alias("event_time"), "risk_probability", "rul",
        F.lit("MEDIUM").alias("risk_level"), F.lit("PRESSURE_JUMP").alias("alert_type"),
        F.col("_p1._std").alias("previous_std"), F.col("_std").alias("current_std"), "prediction_id")
    return _one_per_id(out, [*_RUN_COLS, "previous_std", "current_std"])


def rul_drop(pred: DataFrame, windows: int = 3) -> DataFrame:
    """HIGH alert when remaining life (non-null, not the -1 sentinel) strictly falls over ``windows`` successive
    predictions of a machine."""
    known = pred.where(F.col("rul").isNotNull() & (F.col("rul") >= 0)) \
        .select("machine_id", "window_end", "prediction_id", "risk_probability", "rul")
    lives = ["rul", *[f"_p{i}.rul" for i in range(1, windows)]]
    falls = F.lit(True)
    for newer, older in zip(lives, lives[1:]):
        falls = falls & (F.col(newer) < F.col(older))
    hits = with_previous(known, ["rul"], windows - 1).where(falls)
    out = hits.select(
        F.concat(F.lit("feature-rul_drop-"), F.col("machine_id").cast("string"), F.lit("-"),
                 F.col("window_end").cast("string")).alias("alert_id"),
        "machine_id", F.col("window_end").alias("event_time"), "risk_probability", "rul",
        F.lit("HIGH").alias("risk_level"), F.lit("RUL_DROP").alias("alert_type"),
        F.col(lives[-1]).alias("rul_before"), "prediction_id")
    return _one_per_id(out, [*_RUN_COLS, "rul_before"])


def model_and_pattern(threshold: DataFrame, pattern: DataFrame) -> DataFrame:
    """CRITICAL escalation for each (machine, event_time) where both the threshold and the pattern alert fired."""
    t = threshold.groupBy("machine_id", "event_time").agg(F.max("risk_probability").alias("tp"),
                                                          F.min("rul").alias("tr"))
    c = pattern.groupBy("machine_id", "event_time").agg(F.max("risk_probability").alias("cp"),
                                                        F.min("rul").alias("cr"))
    both = t.join(c, ["machine_id", "event_time"])
    return both.select(
        F.concat(F.lit("composite-model-cep-"), F.col("machine_id").cast("string"), F.lit("-"),
                 F.col("event_time").cast("string")).alias("alert_id"),
        "machine_id", "event_time", F.greatest("tp", "cp").alias("risk_probability"),
        F.least("tr", "cr").alias("rul"), F.lit("CRITICAL").alias("risk_level"),
        F.lit("MODEL_AND_PATTERN").alias("alert_type"))
