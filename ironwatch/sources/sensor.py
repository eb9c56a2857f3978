"""Sensor messages: parsing, strict validation, quarantine and the socket gateway's rules.

Messages are JSON objects ``{"machineId", "cycle", "pressure", "temperature", "speed", "eventTime"}``.  They are
parsed with an all-text schema so that quoted numbers (``"3.50"``) are accepted; numeric text is then checked
with a pattern before casting, so that text such as ``"M-12"``, ``"1d"`` or an ISO date becomes null instead of
something a lenient cast would accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.functions.exprs import is_finite
from ironwatch.schemas import SENSOR_TEXT_SCHEMA

# Longest line the socket gateway accepts, in characters.
MAX_GATEWAY_LINE = 262_144

_INT_TEXT = r"^-?[0-9]+\z"
_DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")


def strip_message(value) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (a linear scan, safe on very long lines)."""
    return F.btrim(F.col(value) if isinstance(value, str) else value, F.lit(" \t\r\n"))


def drop_trailing_cr(value) -> Column:
    """Remove one trailing carriage return."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _whole_number(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(_INT_TEXT), text.try_cast(dtype))


def _number(unquoted: Column) -> Column:
    ok = unquoted.rlike(_DOUBLE_TEXT) | unquoted.isin(*_SPECIAL_DOUBLES)
    return F.when(ok, unquoted.try_cast("double"))


_FIELDS = [("machineId", "machine_id"), ("cycle", "cycle"), ("pressure", "pressure"), ("temperature", "temperature"),
           ("speed", "speed"), ("eventTime", "event_time")]


def _objects(text: Column) -> Column:
    """The JSON objects in a text.  Read as elements of a list, since the reader would otherwise stop after the first object
    and overlook what follows it."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{SENSOR_TEXT_SCHEMA}>>")


def parse_readings(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add typed reading columns parsed from message column ``value`` (all null when the text is not a JSON
    object), keeping the columns in ``keep`` (default: all).

    Each step is its own projection referencing the previous one's columns, so the message is stripped once,
    parsed once (one ``from_json`` for all six fields) and every field's text is checked once; written as one
    nested expression, the optimizer would split the parse per field and repeat it inside every branch."""
    keep = list(df.columns) if keep is None else list(keep)
    stripped = df.select(*keep, strip_message(value).alias("_text"))
    is_object = F.col("_text").startswith("{") & F.col("_text").endswith("}")
    objects = stripped.select(*keep, F.when(is_object, _objects(F.col("_text"))).alias("_objects"))
    parsed = objects.select(*keep, F.when(F.size("_objects") == 1, F.col("_objects")[0]).alias("_j"))
    texts = parsed.select(*keep, *[F.col("_j")[src].alias(f"_t_{dst}") for src, dst in _FIELDS])
    # a bare NaN / Infinity token comes back from the JSON reader as its quoted text
    unquoted = texts.select(*keep, *[
        (F.regexp_replace(F.col(f"_t_{dst}"), r'^"(NaN|-?Infinity)"$', "$1")
         if dst in ("pressure", "temperature", "speed") else F.col(f"_t_{dst}")).alias(f"_t_{dst}")
        for _, dst in _FIELDS])
    return unquoted.select(
        *keep,
        _whole_number(F.col("_t_machine_id"), "int").alias("machine_id"),
        _whole_number(F.col("_t_cycle"), "int").alias("cycle"),
        _number(F.col("_t_pressure")).alias("pressure"),
        _number(F.col("_t_temperature")).alias("temperature"),
        _number(F.col("_t_speed")).alias("speed"),
        _whole_number(F.col("_t_event_time"), "bigint").alias("event_time"))


def parse_sensor(feed: DataFrame, value: str = "value", keep: tuple[str, ...] = ("record_id", "arrival_ts", "channel")
                 ) -> DataFrame:
    """One typed reading per message; unparseable messages give all-null reading columns."""
    return parse_readings(feed, value, list(keep))


def strict_valid(df: DataFrame | None = None) -> Column:
    """Strict validation: machine_id > 0, cycle >= 0, finite measures, event_time > 0 (null fails)."""
    rule = ((F.col("machine_id") > 0) & (F.col("cycle") >= 0) & is_finite("pressure") & is_finite("temperature")
            & is_finite("speed") & (F.col("event_time") > 0))
    return F.coalesce(rule, F.lit(False))


def with_validity(feed: DataFrame, value: str = "value") -> DataFrame:
    """Parse once and tag each message with ``is_valid``; the raw text is kept for the quarantine branch."""
    base = feed.select("record_id", "arrival_ts", "channel", F.col(value).alias("raw_value"))
    parsed = parse_readings(base, "raw_value")
    return parsed.withColumn("is_valid", strict_valid())


def _route(tagged: DataFrame, cols: list[str], valid: bool) -> DataFrame:
    """Rows whose ``is_valid`` equals ``valid``, projected to ``cols``.

    The selection happens inside a generator (``inline`` over a filtered one-element array) rather than in a
    Filter, so the optimizer cannot push the predicate below the parsing projections (which would substitute and
    repeat the whole parse inside the predicate)."""
    row = F.struct(*[F.col(c) for c in cols])
    one = F.array(F.struct(F.col("is_valid").alias("_v"), row.alias("_r")))
    kept = F.filter(one, lambda x: x["_v"] if valid else ~x["_v"])
    return tagged.select(F.inline(kept)).select("_r.*")


def valid_readings(feed: DataFrame, keep_delivery: bool = True) -> DataFrame:
    """Readings passing strict validation; delivery columns are kept for ordering rules downstream."""
    cols = ["record_id", "machine_id", "cycle", "pressure", "temperature", "speed", "event_time"]
    if keep_delivery:
        cols = ["record_id", "arrival_ts", "machine_id", "cycle", "pressure", "temperature", "speed", "event_time"]
    return _route(with_validity(feed), cols, True)


def quarantine(feed: DataFrame) -> DataFrame:
    """Messages failing parsing or strict validation, with their untouched raw text."""
    routed = _route(with_validity(feed), ["record_id", "arrival_ts", "raw_value"], False)
    return routed.withColumnRenamed("raw_value", "value")


def gateway_line_check(feed: DataFrame) -> DataFrame:
    """Socket gateway framing plus its looser range check: accepted / invalid / skipped per socket line."""
    socket = feed.where(F.col("channel") == "socket")
    framed = socket.select("record_id", drop_trailing_cr("value").alias("line"))
    framed = framed.select("record_id", "line", (F.length("line") > MAX_GATEWAY_LINE).alias("too_long"),
                           (F.btrim(F.col("line"), F.lit(" \t")) == "").alias("empty"))
    parsed = parse_readings(framed, "line", ["record_id", "too_long", "empty"])
    accepted = (F.col("machine_id").isNotNull()
                & is_finite("pressure") & F.col("pressure").between(0.0, 5000.0)
                & is_finite("temperature") & F.col("temperature").between(-100.0, 5000.0))
    status = (F.when(F.col("too_long") | F.col("empty"), F.lit("skipped"))
              .when(F.coalesce(accepted, F.lit(False)), F.lit("accepted")).otherwise(F.lit("invalid")))
    return parsed.select("record_id", F.when(~(F.col("too_long") | F.col("empty")), F.col("machine_id"))
                         .cast("int").alias("machine_id"), status.alias("status"))


def gateway_counters(checked: DataFrame) -> DataFrame:
    """Accepted and invalid line counters keyed by the machine id as text (null key for lines without one).  Skipped
    lines are left out after counting: a filter on the status would have to parse every line once more for each of its
    terms."""
    counts = checked.groupBy(F.col("machine_id").cast("string").alias("machine_key")).agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "invalid").alias("invalid"))
    return counts.where("accepted > 0 OR invalid > 0")
