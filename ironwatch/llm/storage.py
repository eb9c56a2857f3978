"""Where jobs keep intermediate results: the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironwatch.session import work_folder


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A path of its own for one result; nothing is there yet."""
    return work_folder(spark, purpose)


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, so that later steps neither repeat its work nor depend
    on the executors that did it.  Spark removes the files once the frame is no longer in use, where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)
