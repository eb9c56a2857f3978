"""Event-time lateness measured against delivery order.

The streaming jobs drop a reading from a window once the largest event time seen *before* it (in delivery order)
has passed that window's end by more than a bound.  In batch form this needs, for every reading, the running
maximum of event_time over all earlier deliveries.  A single global window would pull the whole stream into one
task, so the prefix maximum is computed in two levels:

1. delivery time is cut into fixed buckets; within each bucket a window (partitioned by bucket) gives the running
   maximum of the earlier rows of that bucket;
2. one row per bucket carries the bucket maximum; a prefix over that small table (one row per bucket, its size
   set by the time span and bucket width, not by the data volume) gives the maximum of all earlier buckets.

The two are joined back on the bucket id; adaptive execution broadcasts the bucket table once it has measured it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60_000
#: Rows that are ordered in one task.
BUCKET_ROWS = 1_000_000


def bucket_length(df: DataFrame, rows: int = BUCKET_ROWS) -> int:
    """Milliseconds of delivery that hold about ``rows`` rows in the busiest minute, a minute at most."""
    minute = F.floor(F.unix_micros("arrival_ts") / F.lit(DEFAULT_BUCKET_MS * 1000))
    most = df.groupBy(minute.alias("minute")).count().agg(F.max("count")).first()[0] or 1
    return max(1, min(DEFAULT_BUCKET_MS, DEFAULT_BUCKET_MS * rows // most))


def max_before(df: DataFrame, value: str = "event_time", out: str = "max_before",
               bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out`` = max(value) over all rows delivered strictly before each row, by (arrival_ts, record_id).
    Null for the first delivery."""
    bucket = F.floor(F.unix_micros(F.col("arrival_ts")) / F.lit(bucket_ms * 1000)).cast("bigint")
    tagged = df.withColumn("_dbucket", bucket)
    in_bucket = (Window.partitionBy("_dbucket").orderBy("arrival_ts", "record_id")
                 .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("_local_max", F.max(value).over(in_bucket))
    per_bucket = tagged.groupBy("_dbucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.orderBy("_dbucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_dbucket", F.max("_bucket_max").over(earlier).alias("_prev_max"))
    joined = local.join(prefix, "_dbucket", "left")
    return joined.withColumn(out, F.greatest("_local_max", "_prev_max")).drop("_dbucket", "_local_max", "_prev_max")


def kept_in_window(bound_ms: int, watermark: str = "max_before", window_end: str = "window_end"):
    """A reading stays in its window unless window_end <= watermark - bound.  A window at the end of time, whose end is
    null because it exceeds 64 bits, is never late."""
    return F.col(watermark).isNull() | F.col(window_end).isNull() \
        | (F.col(window_end) > F.col(watermark) - F.lit(bound_ms))
