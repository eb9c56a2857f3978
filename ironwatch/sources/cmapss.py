"""Run-to-failure text files (C-MAPSS layout), one row per physical line in ``engine_text_lines``.

train_/test_ lines hold 26 whitespace-separated numbers: unit, cycle, setting1..3, s1..s21.  RUL_ files hold one
whole number per line; line k is the remaining life of test unit k of the same fleet and FD number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.sources.sensor import drop_trailing_cr

SETTINGS = [f"setting{i}" for i in range(1, 4)]
SENSORS = [f"s{i}" for i in range(1, 22)]
COLUMNS = ["unit", "cycle", *SETTINGS, *SENSORS]

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WHOLE = r"^[+-]?[0-9]+\z"


def _file_parts(lines: DataFrame) -> DataFrame:
    """fleet (directory), kind (train / test / RUL) and fd (1..4) from file_name."""
    name = F.regexp_extract("file_name", r"([^/]+)$", 1)
    return lines.select(
        "*", F.regexp_extract("file_name", r"^(.*)/[^/]+$", 1).alias("fleet"),
        F.regexp_extract(name, r"^(train|test|RUL)_", 1).alias("kind"),
        F.regexp_extract(name, r"FD0*([0-9]+)", 1).cast("int").alias("fd"))


def _clean_line() -> Column:
    return F.btrim(drop_trailing_cr("line"), F.lit(" \t"))


def _tokens() -> Column:
    return F.split(_clean_line(), r"[ \t]+")


def parse_engine_lines(lines: DataFrame) -> DataFrame:
    """Typed 26-column rows from train_ and test_ lines; lines with fewer than 26 tokens or a non-numeric token
    among the first 26 are skipped."""
    parts = _file_parts(lines).where(F.col("kind").isin("train", "test"))
    t = parts.select("fleet", "fd", "kind", "line_no", _tokens().alias("tok"))
    ok = ((F.size("tok") >= 26) & F.get(F.col("tok"), 0).rlike(_WHOLE) & F.get(F.col("tok"), 1).rlike(_WHOLE)
          & F.forall(F.slice("tok", 3, 24), lambda x: x.rlike(_NUM)))
    t = t.where(ok)
    typed = [F.get(F.col("tok"), 0).cast("int").alias("unit"), F.get(F.col("tok"), 1).cast("int").alias("cycle")]
    typed += [F.get(F.col("tok"), i + 2).cast("double").alias(c) for i, c in enumerate(SETTINGS + SENSORS)]
    return t.select("fleet", "fd", "kind", "line_no", *typed).where(F.col("unit").isNotNull()
                                                                    & F.col("cycle").isNotNull())


def extract_sensor(lines: DataFrame) -> DataFrame:
    """Machine, cycle, pressure (s2), temperature (s3) and speed (s4) from train_ lines, as the file replayer
    feeds them to the sensor topic; only the five tokens used are checked."""
    parts = _file_parts(lines).where(F.col("kind") == "train")
    t = parts.select("fleet", "fd", "line_no", _tokens().alias("tok"))
    ok = ((F.size("tok") >= 9) & F.get(F.col("tok"), 0).rlike(_WHOLE) & F.get(F.col("tok"), 1).rlike(_WHOLE)
          & F.get(F.col("tok"), 6).rlike(_NUM) & F.get(F.col("tok"), 7).rlike(_NUM) & F.get(F.col("tok"), 8).rlike(_NUM))
    out = t.where(ok).select("fleet", "fd", "line_no", F.get(F.col("tok"), 0).cast("int").alias("machine_id"),
                             F.get(F.col("tok"), 1).cast("int").alias("cycle"),
                             F.get(F.col("tok"), 6).cast("double").alias("pressure"),
                             F.get(F.col("tok"), 7).cast("double").alias("temperature"),
                             F.get(F.col("tok"), 8).cast("double").alias("speed"))
    return out.where(F.col("machine_id").isNotNull() & F.col("cycle").isNotNull())


def read_rul_truth(lines: DataFrame) -> DataFrame:
    """unit = line number of the RUL_ file, true_rul = the whole number on it; other lines give no row."""
    parts = _file_parts(lines).where(F.col("kind") == "RUL")
    v = _clean_line()
    return parts.where(v.rlike(_WHOLE)).select("fleet", "fd", F.col("line_no").alias("unit"),
                                                v.cast("int").alias("true_rul")).where(F.col("true_rul").isNotNull())


def train_labels(parsed: DataFrame, horizon: int = 30) -> DataFrame:
    """rul = last cycle of the unit - cycle; at risk when rul <= horizon.  The per-unit maximum is a small
    aggregate joined back (no window over a whole unit)."""
    train = parsed.where(F.col("kind") == "train")
    last = train.groupBy("fleet", "fd", "unit").agg(F.max("cycle").alias("max_cycle"))
    j = train.join(last, ["fleet", "fd", "unit"])
    rul = F.col("max_cycle") - F.col("cycle")
    return j.select("fleet", "fd", "line_no", "unit", "cycle", "max_cycle", rul.alias("rul"),
                    (rul <= horizon).cast("int").alias("risk_label"))


def test_labels(parsed: DataFrame, truth: DataFrame, horizon: int = 30) -> DataFrame:
    """rul = true remaining life at the last observed cycle + (last cycle - cycle); units without truth drop."""
    test = parsed.where(F.col("kind") == "test")
    last = test.groupBy("fleet", "fd", "unit").agg(F.max("cycle").alias("last_cycle"))
    j = test.join(last, ["fleet", "fd", "unit"]).join(truth, ["fleet", "fd", "unit"])
    rul = F.col("true_rul") + F.col("last_cycle") - F.col("cycle")
    return j.select("fleet", "fd", "line_no", "unit", "cycle", rul.alias("rul"),
                    (rul <= horizon).cast("int").alias("risk_label"))
