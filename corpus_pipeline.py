"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix, and write token records.

Each stage takes what the one before it kept, with the columns of ``documents``, and its result is written as Parquet
before the next one starts, so a lost executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironwatch.llm.decontaminate import drop_contaminated
from ironwatch.llm.mixing import remixed
from ironwatch.llm.simhash import drop_near_duplicates
from ironwatch.llm.storage import shared_folder
from ironwatch.llm.token_records import token_digests
from ironwatch.llm.toxicity import drop_toxic
from ironwatch.sources.tables import read


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not reject at the threshold of their language."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of under-represented languages repeated until the languages have their target weights."""
    return remixed(docs, read(spark, sf_dir, "labels"))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token record files in the shared folder, described document by document from what they hold."""
    return token_digests(docs)


STAGES = [("toxicity", toxicity), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("token records", token_files)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one does."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
