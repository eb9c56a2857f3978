"""Small files next to tables, in whatever store Spark reads its tables from."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _store(spark, path)
    return store.exists(where)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, sorted; none if it does not exist."""
    store, where = _store(spark, folder)
    return sorted(f.getPath().getName() for f in store.listStatus(where)) if store.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str:
    store, where = _store(spark, path)
    stream = store.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that readers see whole or not at all.  If ``path`` exists already, it stays and the call fails."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    folder, _, name = path.rpartition("/")
    store, draft = _store(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = store.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    hadoop = jvm.org.apache.hadoop.fs
    overwrite_nothing = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(draft, hadoop.Path(path), overwrite_nothing)
