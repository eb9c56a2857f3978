"""Archives of prediction messages, one JSON object per line, and training sets as CSV.

The order of lines is the order of delivery: files follow each other by name, and lines within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.schemas import FEATURE_TABLE_COLUMNS, WINDOW_FEATURES, camel
from ironwatch.sources import files, messages

_BIG = ("window_start", "window_end")
FIELDS = {c: "double" if c in WINDOW_FEATURES else "bigint" if c in _BIG else "int" for c in FEATURE_TABLE_COLUMNS}
TRAINING_SCHEMA = ", ".join(f"{c} {kind}" for c, kind in (FIELDS | {"rul": "double", "risk_label": "int"}).items())


def write_archive(rows: DataFrame, folder: str, order: list[str], columns: list[str]) -> None:
    """Write ``columns`` of each row as one JSON line with camel-case names, sorted by ``order`` over all files.  Null and
    non-finite values are written as null."""
    def value(name: str):
        column = F.col(name)
        finite = dict(rows.dtypes)[name] in ("double", "float")
        return (F.when(~F.isnan(column) & (F.abs(column) < float("inf")), column) if finite else column).alias(camel(name))

    line = F.to_json(F.struct(*map(value, columns)), {"ignoreNullFields": "false"})
    rows.orderBy(*order).select(line.alias("value")).write.text(folder)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file, or of all files in a folder: ``accepted`` (a JSON object), ``position`` to order them by, and
    the feature columns, null where a line has none.  A missing path and an empty file give no rows.  A feature that no
    object names at all is an error."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], "accepted boolean, position struct<file: string, block: bigint, line: bigint>, "
                                     + ", ".join(f"{c} {kind}" for c, kind in FIELDS.items()))
    position = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("line"))
    lines = spark.read.text(path).select("value", position.alias("position"))
    names = F.json_object_keys("value")
    named = messages.read_objects(lines, {}, None).where("accepted").agg(
        F.count(F.lit(1)).alias("objects"), *[F.max(F.array_contains(names, camel(c))).alias(c) for c in FIELDS]).first()
    missing = [c for c in FIELDS if not named[c]]
    if named["objects"] and missing:
        raise ValueError(f"archive is missing required columns: {', '.join(missing)}")
    return messages.read_objects(lines, FIELDS, None).drop("value")


def write_training_csv(rows: DataFrame, folder: str) -> None:
    """Export a training set with header, ordered over all files by machine, cycle and window."""
    columns = [c.split()[0] for c in TRAINING_SCHEMA.split(", ")]
    rows.select(*columns).orderBy("machine_id", "cycle_end", "window_start").write.option("header", True).csv(folder)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """A training set as exported; a missing path gives no rows."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], TRAINING_SCHEMA)
    return spark.read.schema(TRAINING_SCHEMA).option("header", True).csv(path)
