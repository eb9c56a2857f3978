"""Sensor ingestion jobs: parsing, the clean detail table, quarantine, gateway checks and window features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.operators import lateness, windows
from ironwatch.operators.frames import with_one_row
from ironwatch.operators.scoring import DEFAULT_MODEL_VERSION, score_fallback
from ironwatch.operators.upsert import KeyedMerge
from ironwatch.schemas import CHANNELS, FEATURE_TABLE_COLUMNS
from ironwatch.session import materialize, work_folder
from ironwatch.sources import sensor
from ironwatch.sources.keyed_table import KeyedTable
from ironwatch.sources.tables import read

OFFLINE_LATE_BOUND_MS = 3_000
ONLINE_LATE_BOUND_MS = 10_000


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "sensor_feed")


def sensor_readings_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message as typed reading columns (all null when unparseable)."""
    return sensor.parse_sensor(_feed(spark, tables_dir))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings with their delivery columns (arrival_ts, record_id) for ordering rules."""
    return sensor.valid_readings(_feed(spark, tables_dir))


def dwd_sensor_clean_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean detail table: readings passing strict validation, unchanged and not deduplicated."""
    return clean_readings(spark, tables_dir).drop("arrival_ts")


def sensor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of every message that fails parsing or strict validation."""
    return sensor.quarantine(_feed(spark, tables_dir))


def gateway_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor.gateway_line_check(_feed(spark, tables_dir))


def gateway_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor.gateway_counters(sensor.gateway_line_check(_feed(spark, tables_dir)))


def window_features_tumbling(spark: SparkSession, tables_dir: str, size_ms: int = 30_000) -> DataFrame:
    return windows.tumbling_features(clean_readings(spark, tables_dir), size_ms)


def window_features_sliding(spark: SparkSession, tables_dir: str, size_ms: int = 30_000,
                            slide_ms: int = 5_000) -> DataFrame:
    return windows.sliding_features(clean_readings(spark, tables_dir), size_ms, slide_ms)


def trailing_features_arrival(spark: SparkSession, tables_dir: str, size_ms: int = 30_000) -> DataFrame:
    return windows.trailing_features(clean_readings(spark, tables_dir), size_ms)


def write_detail(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean detail table below ``output_dir`` (by default a new work folder) and read it back, so that
    messages are parsed once however often their readings are used."""
    path = f"{output_dir or work_folder(spark, 'warehouse')}/detail"
    clean_readings(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def _with_watermark(detail: DataFrame) -> DataFrame:
    return lateness.max_before(detail, "event_time", "watermark_max", lateness.bucket_length(detail))


def offline_features(readings_with_max: DataFrame, size_ms: int = 30_000,
                     bound_ms: int = OFFLINE_LATE_BOUND_MS) -> DataFrame:
    """Tumbling features over the readings the lateness rule keeps."""
    placed = windows.assign_tumbling_window(readings_with_max, size_ms)
    kept = placed.where(lateness.kept_in_window(bound_ms, "watermark_max"))
    return windows.tumbling_features(kept.drop("window_start", "window_end", "watermark_max"), size_ms)


def offline_warehouse_job(spark: SparkSession, tables_dir: str, size_ms: int = 30_000,
                          bound_ms: int = OFFLINE_LATE_BOUND_MS, output_dir: str | None = None) -> DataFrame:
    """Batch form of the offline warehouse stream: the clean detail table, and 30 s tumbling features without late
    readings.  ``streaming.windowed.offline_warehouse`` produces the same tables incrementally.  With ``output_dir``, both
    tables are written there (``detail`` and ``features``)."""
    features = offline_features(_with_watermark(write_detail(spark, tables_dir, output_dir)), size_ms, bound_ms)
    if output_dir is None:
        return features
    features.write.parquet(f"{output_dir}/features")
    return spark.read.parquet(f"{output_dir}/features")


def late_reading_audit(spark: SparkSession, tables_dir: str, size_ms: int = 30_000,
                       bound_ms: int = OFFLINE_LATE_BOUND_MS) -> DataFrame:
    """Valid readings the offline lateness rule leaves out of their tumbling window."""
    r = windows.assign_tumbling_window(_with_watermark(write_detail(spark, tables_dir)), size_ms)
    late = r.where(~lateness.kept_in_window(bound_ms, "watermark_max"))
    wm = F.col("watermark_max") - F.lit(bound_ms)
    return late.select("record_id", "machine_id", "event_time", "window_start", "window_end",
                       wm.alias("watermark"), (wm - F.col("window_end")).alias("lateness_ms"))


#: The stored feature table: a later revision of a window replaces it.
FEATURE_TABLE = KeyedMerge(("machine_id", "window_start"), ("revision",), (),
                           tuple(c for c in FEATURE_TABLE_COLUMNS if c not in ("machine_id", "window_start")),
                           tuple(FEATURE_TABLE_COLUMNS), created=None, updated="revision")


def feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored feature table at ``path``, in one bucket for each hour of windows."""
    return KeyedTable(spark, path, FEATURE_TABLE, F.floor(F.col("window_start") / 3_600_000))


def late_reading_backfill_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              size_ms: int = 30_000, bound_ms: int = OFFLINE_LATE_BOUND_MS) -> DataFrame:
    """Recompute the windows that lost late readings, from all their readings, and replace only them in the stored
    feature table below ``output_dir``, which is built first if there is none.  Returns the repaired windows with the
    number of late readings and whether they are new."""
    folder = output_dir or work_folder(spark, "backfill")
    table = feature_table(spark, f"{folder}/features")
    readings = windows.assign_tumbling_window(_with_watermark(write_detail(spark, tables_dir)), size_ms)
    on_time = lateness.kept_in_window(bound_ms, "watermark_max")
    plain = lambda df: df.drop("window_start", "window_end", "watermark_max")
    if not table.versions():
        table.upsert(windows.tumbling_features(plain(readings.where(on_time)), size_ms).withColumn("revision", F.lit(0)))
    keys = ["machine_id", "window_start"]
    late = readings.where(~on_time).groupBy(*keys).agg(F.count(F.lit(1)).alias("late_readings"))
    whole = windows.tumbling_features(plain(readings.join(late, keys, "left_semi")), size_ms).join(late, keys)
    before = table.read().select(*keys, F.lit(False).alias("_new"))
    repaired = materialize(whole.join(before, keys, "left").withColumn("is_new", F.col("_new").isNull()).drop("_new"))
    table.upsert(repaired.withColumn("revision", F.lit(1)))
    return repaired.select(*FEATURE_TABLE_COLUMNS, "late_readings", "is_new")


def online_features(readings_with_max: DataFrame, size_ms: int = 30_000, slide_ms: int = 5_000,
                    bound_ms: int = ONLINE_LATE_BOUND_MS) -> DataFrame:
    """Sliding features where each reading is dropped from the windows the watermark has already passed."""
    return windows.sliding_aggregates(readings_with_max, size_ms, slide_ms,
                                      lateness.kept_in_window(bound_ms, "watermark_max"))


def online_inference_job(spark: SparkSession, tables_dir: str, size_ms: int = 30_000, slide_ms: int = 5_000,
                         bound_ms: int = ONLINE_LATE_BOUND_MS, version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Batch form of the online inference stream: sliding features scored by the fallback rule."""
    feats = online_features(_with_watermark(write_detail(spark, tables_dir)), size_ms, slide_ms, bound_ms)
    scored = score_fallback(feats, version)
    return scored.select("prediction_id", *FEATURE_TABLE_COLUMNS, "rul", "risk_probability", "risk_label",
                         "risk_level", "model_version")


def extended_window_stats(spark: SparkSession, tables_dir: str, size_ms: int = 30_000, last_n: int = 3
                          ) -> DataFrame:
    """Range, coefficient of variation, least-squares slope (per second), mean step and mean of the last
    ``last_n`` readings per channel and tumbling window.

    One shuffle by (machine, window): the ranking window and the aggregation share that partitioning.
    """
    r = clean_readings(spark, tables_dir)
    start = F.col("event_time") - F.pmod(F.col("event_time"), F.lit(size_ms))
    r = r.withColumn("window_start", start)
    order = [F.col("event_time").desc(), F.col("arrival_ts").desc(), F.col("record_id").desc()]
    ranked = r.withColumn("_from_end", F.row_number().over(
        Window.partitionBy("machine_id", "window_start").orderBy(*order)))
    # seconds since the window start keep the regression numerically stable
    x = (F.col("event_time") - F.col("window_start")) / F.lit(1000.0)
    first_key = F.struct("event_time", F.unix_micros("arrival_ts"), "record_id")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for ch in CHANNELS:
        aggs += [F.min(ch).alias(f"_{ch}_min"), F.max(ch).alias(f"_{ch}_max"), F.avg(ch).alias(f"_{ch}_avg"),
                 F.stddev_pop(ch).alias(f"_{ch}_std"), F.regr_slope(F.col(ch), x).alias(f"_{ch}_slope"),
                 F.min_by(ch, first_key).alias(f"_{ch}_first"), F.max_by(ch, first_key).alias(f"_{ch}_last"),
                 F.avg(F.when(F.col("_from_end") <= last_n, F.col(ch))).alias(f"_{ch}_last_avg")]
    g = ranked.groupBy("machine_id", "window_start").agg(*aggs)
    out = [F.col("machine_id"), F.col("window_start")]
    for ch in CHANNELS:
        avg, n = F.col(f"_{ch}_avg"), F.col("_n")
        out += [(F.col(f"_{ch}_max") - F.col(f"_{ch}_min")).alias(f"{ch}_range"),
                F.when(avg != 0, F.col(f"_{ch}_std") / avg).alias(f"{ch}_cv"),
                F.coalesce(F.col(f"_{ch}_slope"), F.lit(0.0)).alias(f"{ch}_slope"),
                F.when(n > 1, (F.col(f"_{ch}_last") - F.col(f"_{ch}_first")) / (n - 1)).otherwise(F.lit(0.0))
                .alias(f"{ch}_diff_mean"),
                F.col(f"_{ch}_last_avg").alias(f"{ch}_last_avg")]
    return g.select(*out)


def machine_baseline_stats(spark: SparkSession, tables_dir: str, detail: DataFrame | None = None) -> DataFrame:
    """Per machine reading count and highest cycle, with fleet totals on every row."""
    d = detail if detail is not None else dwd_sensor_clean_build(spark, tables_dir)
    per = d.groupBy("machine_id").agg(F.count(F.lit(1)).alias("rows"), F.max("cycle").alias("max_cycle"))
    totals = d.agg(F.count(F.lit(1)).alias("total_rows"), F.countDistinct("machine_id").alias("machines"),
                   F.min("machine_id").alias("min_machine_id"), F.max("machine_id").alias("max_machine_id"))
    return with_one_row(per, totals)


def load_reconciliation(spark: SparkSession, tables_dir: str, detail: DataFrame | None = None) -> DataFrame:
    """Compare the valid readings of the source with the written detail table, per machine and in total.

    ``detail`` is the table that an earlier warehouse run has written; without it, the warehouse job runs first."""
    expected = dwd_sensor_clean_build(spark, tables_dir)
    if detail is None:
        folder = work_folder(spark, "warehouse")
        offline_warehouse_job(spark, tables_dir, output_dir=folder)
        detail = spark.read.parquet(f"{folder}/detail")
    actual = detail
    e = expected.groupBy("machine_id").agg(F.count(F.lit(1)).alias("expected_rows"),
                                           F.max("cycle").alias("expected_max_cycle"))
    a = actual.groupBy("machine_id").agg(F.count(F.lit(1)).alias("actual_rows"),
                                         F.max("cycle").alias("actual_max_cycle"))
    joined = e.join(a, "machine_id", "full")
    row_ok = F.coalesce(F.col("expected_rows") == F.col("actual_rows"), F.lit(False))
    cycle_ok = F.coalesce(F.col("expected_max_cycle") == F.col("actual_max_cycle"), F.lit(False))
    per = joined.select("machine_id", "expected_rows", "actual_rows", "expected_max_cycle", "actual_max_cycle",
                        row_ok.alias("row_ok"), cycle_ok.alias("cycle_ok"))
    verdict = per.agg(
        (F.coalesce(F.sum("expected_rows"), F.lit(0)) == F.coalesce(F.sum("actual_rows"), F.lit(0))).alias("_t"),
        (F.count("expected_rows") == F.count("actual_rows")).alias("_m"),
        F.coalesce(F.bool_and(F.col("row_ok") & F.col("cycle_ok")), F.lit(True)).alias("_all"))
    verdict = verdict.select(F.when(F.col("_t") & F.col("_m") & F.col("_all"), "PASS").otherwise("FAIL")
                             .alias("verdict"))
    return with_one_row(per, verdict)


def dws_csv_lines(features: DataFrame) -> DataFrame:
    """The external feature table's text line per window: 21 comma-joined fields, doubles with 6 decimals."""
    ints = ["machine_id", "window_start", "window_end", "sample_count", "cycle_start", "cycle_end"]
    parts = [F.col(c).cast("string") for c in ints]
    parts += [F.format_string("%.6f", F.col(c)) for c in FEATURE_TABLE_COLUMNS[6:]]
    return features.select("machine_id", "window_start", F.concat_ws(",", *parts).alias("line"))


def dws_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dws_csv_lines(offline_warehouse_job(spark, tables_dir))


def write_dws_csv(features: DataFrame, path: str) -> None:
    """Write the feature lines as text files under the feature table location."""
    dws_csv_lines(features).select("line").write.mode("overwrite").text(path)
