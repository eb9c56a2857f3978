"""Per-machine window features over sensor readings.

A feature vector summarises the readings of one machine in one window: sample count, first and last cycle and,
for pressure, temperature and speed, min / max / mean / population standard deviation / trend.  Trend is the value
of the latest reading by event time minus that of the earliest; when event times tie, the reading delivered first
(``arrival_ts`` then ``record_id``) wins at either end.

All aggregates are declarative and partial-mergeable (``min_by`` / ``max_by`` / ``stddev_pop``), so Spark combines
them map-side before the shuffle on (machine, window); no window buffers its readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironwatch.schemas import CHANNELS, FEATURE_TABLE_COLUMNS

DEFAULT_SIZE_MS = 30_000
DEFAULT_SLIDE_MS = 5_000
#: Window lengths in a stretch of time whose windows are computed in one task.
STRETCH_WINDOWS = 20


def _delivery_key() -> Column:
    return F.unix_micros(F.col("arrival_ts"))


def _first_key() -> Column:
    """Earliest event time, ties to the earliest delivery."""
    return F.struct(F.col("event_time"), _delivery_key(), F.col("record_id"))


def _last_key() -> Column:
    """Latest event time, ties to the earliest delivery."""
    return F.struct(F.col("event_time"), -_delivery_key(), -F.col("record_id"))


def feature_aggs() -> list[Column]:
    """The 18 aggregate columns of a feature vector (everything but machine_id / window bounds)."""
    out = [F.count(F.lit(1)).cast("int").alias("sample_count"),
           F.min("cycle").alias("cycle_start"), F.max("cycle").alias("cycle_end")]
    for ch in CHANNELS:
        out += [F.min(ch).alias(f"{ch}_min"), F.max(ch).alias(f"{ch}_max"), F.avg(ch).alias(f"{ch}_avg"),
                F.stddev_pop(ch).alias(f"{ch}_std"),
                (F.max_by(ch, _last_key()) - F.min_by(ch, _first_key())).alias(f"{ch}_trend")]
    return out


def _positive_or_default(value: int | None, default: int) -> int:
    return default if value is None or value <= 0 else int(value)


def _window_end(size_ms: int) -> Column:
    """Null where the end of a window exceeds 64 bits."""
    return F.try_add("window_start", F.lit(size_ms).cast("bigint"))


def tumbling_features(readings: DataFrame, size_ms: int | None = DEFAULT_SIZE_MS) -> DataFrame:
    """One feature row per machine and non-empty tumbling window aligned to the epoch."""
    size = _positive_or_default(size_ms, DEFAULT_SIZE_MS)
    start = (F.col("event_time") - F.pmod(F.col("event_time"), F.lit(size))).alias("window_start")
    grouped = readings.groupBy("machine_id", start).agg(*feature_aggs())
    return grouped.select("machine_id", "window_start", _window_end(size).alias("window_end"),
                          *FEATURE_TABLE_COLUMNS[3:])


def assign_tumbling_window(readings: DataFrame, size_ms: int) -> DataFrame:
    """Each reading with the ``window_start`` and ``window_end`` of its tumbling window."""
    start = F.col("event_time") - F.pmod(F.col("event_time"), F.lit(size_ms))
    return readings.withColumn("window_start", start).withColumn("window_end", _window_end(size_ms))


def sliding_window_starts(size_ms: int, slide_ms: int, ts: str = "event_time") -> Column:
    """Array of the starts of every window [s, s + size) that holds ``ts``; starts are multiples of ``slide``."""
    last = F.col(ts) - F.pmod(F.col(ts), F.lit(slide_ms))
    # smallest multiple of slide strictly greater than ts - size
    low = F.col(ts) - F.lit(size_ms)
    first = low - F.pmod(low, F.lit(slide_ms)) + F.lit(slide_ms)
    return F.sequence(first, last, F.lit(slide_ms).cast("bigint"))


def assign_sliding_windows(readings: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Each reading repeated once per sliding window that holds it, with ``window_start`` / ``window_end``."""
    exploded = readings.withColumn("window_start", F.explode(sliding_window_starts(size_ms, slide_ms)))
    return exploded.withColumn("window_end", _window_end(size_ms))


def sliding_aggregates(readings: DataFrame, size_ms: int, slide_ms: int, keep: Column | None = None) -> DataFrame:
    """``machine_id``, ``window_start``, ``window_end`` and the features of every sliding window with readings.  Only those
    readings count in a window for which ``keep`` holds, which may use the bounds of the window.

    Readings are shuffled once for each stretch of time that their windows begin in, mostly one, and repeated for every
    window only there.  So neither the shuffle nor what one task sorts grows with the overlap of the windows."""
    stretch = STRETCH_WINDOWS * max(size_ms, slide_ms)
    stretch_of = lambda start: start - F.pmod(start, F.lit(stretch))
    starts = sliding_window_starts(size_ms, slide_ms)
    # a fixed number: partitions joined for their few bytes would be large once each reading is repeated
    partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = readings.withColumn("_stretch", F.explode(F.array_distinct(F.transform(starts, stretch_of)))) \
        .repartition(partitions, "machine_id", "_stretch")
    here = F.filter(starts, lambda start: stretch_of(start) == F.col("_stretch"))
    placed = dealt.withColumn("window_start", F.explode(here)).withColumn("window_end", _window_end(size_ms))
    if keep is not None:
        placed = placed.where(keep)
    return placed.groupBy("machine_id", "_stretch", "window_start").agg(*feature_aggs()) \
        .select("machine_id", "window_start", _window_end(size_ms).alias("window_end"), *FEATURE_TABLE_COLUMNS[3:])


def sliding_features(readings: DataFrame, size_ms: int | None = DEFAULT_SIZE_MS,
                     slide_ms: int | None = DEFAULT_SLIDE_MS) -> DataFrame:
    """One feature row per machine and non-empty sliding window (size / slide, non-positive means default)."""
    return sliding_aggregates(readings, _positive_or_default(size_ms, DEFAULT_SIZE_MS),
                              _positive_or_default(slide_ms, DEFAULT_SLIDE_MS))


def _frame_stats(w, prefix: str, counts: Column) -> list[Column]:
    """Running aggregates of the readings for which ``counts`` holds."""
    of = lambda value: F.when(counts, value)
    values = [F.col(ch) for ch in CHANNELS]
    cols = [F.count(of(F.lit(1))).over(w).alias(f"{prefix}n"),
            F.min(of(F.col("cycle"))).over(w).alias(f"{prefix}cmin"), F.max(of(F.col("cycle"))).over(w).alias(f"{prefix}cmax"),
            F.min(of(F.struct(_first_key().alias("k"), *values))).over(w).alias(f"{prefix}first"),
            F.max(of(F.struct(_last_key().alias("k"), *values))).over(w).alias(f"{prefix}last")]
    for ch in CHANNELS:
        v = of(F.col(ch))
        cols += [F.min(v).over(w).alias(f"{prefix}{ch}_min"), F.max(v).over(w).alias(f"{prefix}{ch}_max"),
                 F.avg(v).over(w).alias(f"{prefix}{ch}_mean"), F.var_pop(v).over(w).alias(f"{prefix}{ch}_var")]
    return cols


def trailing_features(readings: DataFrame, size_ms: int = DEFAULT_SIZE_MS) -> DataFrame:
    """For each reading r, features over its machine's readings delivered no later than r whose arrival
    millisecond is within ``size_ms`` before r's (r included).  window_end = arrival ms of r.

    Arrival time is cut into blocks as long as the window, so a window is the start of r's block up to r and the end
    of the block before it.  Both parts are running aggregates, one forwards and one backwards, which cost the same
    for every reading however many share its window, and a busy machine is spread over its blocks.  Each reading is
    shuffled once for its own block and once for the next; aggregates are not shuffled.
    """
    ms = F.floor(F.unix_micros(F.col("arrival_ts")) / F.lit(1000)).cast("bigint")
    base = readings.select("record_id", "machine_id", "arrival_ts", "event_time", "cycle", *CHANNELS,
                           F.explode(F.array(F.lit(False), F.lit(True))).alias("_before")) \
        .where("arrival_ts IS NOT NULL").withColumn("arrival_ms", ms) \
        .withColumn("_offset", F.pmod(F.col("arrival_ms"), F.lit(size_ms + 1))) \
        .withColumn("_block", F.col("arrival_ms") - F.col("_offset") + F.when(F.col("_before"), size_ms + 1).otherwise(0))
    block = Window.partitionBy("machine_id", "_block")
    so_far = block.orderBy("arrival_ts", "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # of the block before, a reading needs the end from the first offset above its own
    to_end = block.orderBy(F.desc("_offset"), "_before").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ~F.col("_before")
    both = base.select("*", *_frame_stats(to_end, "b_", F.col("_before"))).select("*", *_frame_stats(so_far, "c_", own)) \
        .where(own)

    nb, nc = F.col("b_n"), F.col("c_n")
    n = nb + nc
    first, last = F.least("b_first", "c_first"), F.greatest("b_last", "c_last")
    out = [F.col("record_id"), F.col("machine_id"), (F.col("arrival_ms") - size_ms).alias("window_start"),
           F.col("arrival_ms").alias("window_end"), n.cast("int").alias("sample_count"),
           F.least("b_cmin", "c_cmin").alias("cycle_start"), F.greatest("b_cmax", "c_cmax").alias("cycle_end")]
    for ch in CHANNELS:
        mb, mc = F.col(f"b_{ch}_mean"), F.col(f"c_{ch}_mean")
        mean = F.when(nb == 0, mc).otherwise((mb * nb + mc * nc) / n)
        m2 = F.when(nb == 0, F.col(f"c_{ch}_var") * nc).otherwise(
            F.col(f"b_{ch}_var") * nb + F.col(f"c_{ch}_var") * nc + (mc - mb) * (mc - mb) * nb * nc / n)
        out += [F.least(f"b_{ch}_min", f"c_{ch}_min").alias(f"{ch}_min"),
                F.greatest(f"b_{ch}_max", f"c_{ch}_max").alias(f"{ch}_max"),
                mean.alias(f"{ch}_avg"),
                F.sqrt(F.greatest(F.lit(0.0), m2 / n)).alias(f"{ch}_std"),
                (last[ch] - first[ch]).alias(f"{ch}_trend")]
    return both.select(*out)
