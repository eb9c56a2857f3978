"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether CRC-32 of ``doc_id`` as text falls in the given fold; a null id falls in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_documents(documents: DataFrame, ids: DataFrame, rows: int) -> pa.Table:
    """At most ``rows`` documents among those with an id in ``ids`` (``doc_id`` and further columns), as a local
    table of ``text``, ``lang`` and the further columns.  Ids are taken in the order of a hash, so the sample is the same on
    every run and independent of how the tables are stored; only its texts leave the executors."""
    drawn = ids.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    return texts.join(F.broadcast(drawn), "doc_id").orderBy(F.xxhash64("doc_id", "text")).limit(rows).toArrow()
