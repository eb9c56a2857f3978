"""Column contracts shared by the operators."""

from __future__ import annotations

CHANNELS = ("pressure", "temperature", "speed")
STATS = ("min", "max", "avg", "std", "trend")

# The 15 window statistics in table order: pressure, temperature, speed, each as min, max, avg, std, trend.
WINDOW_FEATURES = [f"{c}_{s}" for c in CHANNELS for s in STATS]

# The 18 model inputs in their fixed order.
MODEL_FEATURES = ["sample_count", "cycle_start", "cycle_end", *WINDOW_FEATURES]

# The 21 columns of the warehouse feature table (external table order).
FEATURE_TABLE_COLUMNS = ["machine_id", "window_start", "window_end", "sample_count", "cycle_start", "cycle_end",
                         *WINDOW_FEATURES]

READING_COLUMNS = ["machine_id", "cycle", "pressure", "temperature", "speed", "event_time"]

# Raw sensor message fields, all read as text first so quoted numbers survive.
SENSOR_TEXT_SCHEMA = ("machineId STRING, cycle STRING, pressure STRING, temperature STRING, speed STRING, "
                      "eventTime STRING")

PREDICTION_COLUMNS = ["prediction_id", "machine_id", "window_start", "window_end", "cycle_start", "cycle_end", "rul",
                      "risk_probability", "risk_label", "risk_level", "model_version", "event_time", "sample_count",
                      *WINDOW_FEATURES]

ALERT_COLUMNS = ["alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type",
                 "message", "source", "status", "model_version"]


def camel(name: str) -> str:
    """snake_case -> camelCase (``pressure_avg`` -> ``pressureAvg``)."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def snake(name: str) -> str:
    """camelCase -> snake_case (``pressureAvg`` -> ``pressure_avg``)."""
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)


def require_columns(df, required, what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column the frame lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
