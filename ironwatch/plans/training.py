"""Training-set jobs over the warehouse feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import training as tr
from ironwatch.plans.sensor import offline_warehouse_job
from ironwatch.schemas import FEATURE_TABLE_COLUMNS, MODEL_FEATURES
from ironwatch.session import materialize
from ironwatch.sources.archive import read_archive, read_training_csv, write_training_csv


def training_set_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.label_windows(offline_warehouse_job(spark, tables_dir))


def training_from_archive(spark: SparkSession, archive: str, output_dir: str) -> DataFrame:
    """Build the labelled training set from an archive of prediction messages, a file or a folder of JSON lines, and export
    it.  Below ``output_dir`` lie ``skipped`` (the number of lines that were no messages) and ``training``, the exported
    set, which is also returned."""
    lines = read_archive(spark, archive)
    lines.agg(F.count(F.when(~F.col("accepted"), 1)).alias("skipped_lines")).write.json(f"{output_dir}/skipped")
    write_training_csv(archived_training_set(lines), f"{output_dir}/training")
    return read_training_csv(spark, f"{output_dir}/training")


def archived_training_set(lines: DataFrame) -> DataFrame:
    """The labelled training set from lines of an archive; of repeated windows the first delivery counts."""
    keys = ["machine_id", "window_start", "window_end", "cycle_end"]
    others = [c for c in FEATURE_TABLE_COLUMNS if c not in keys]
    first = lines.where("accepted").groupBy(*keys).agg(F.min_by(F.struct(*others), "position").alias("_f"))
    return tr.label_windows(first.select(*keys, "_f.*"))


def machine_split(spark: SparkSession, tables_dir: str, seed: int = tr.DEFAULT_SEED) -> DataFrame:
    """The split of every training row."""
    return training_with_split(spark, tables_dir, seed).select("machine_id", "window_start", "split")


def training_with_split(spark: SparkSession, tables_dir: str, seed: int = tr.DEFAULT_SEED) -> DataFrame:
    """The training set with its split.  The set is computed once: counting machines, splitting and every later use
    read the kept rows instead of the sensor messages."""
    return tr.assign_split(materialize(training_set_build(spark, tables_dir)), seed=seed)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.split_summary(training_with_split(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.class_distribution(training_set_build(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_with_split(spark, tables_dir).where(F.col("split") == "train")
    return tr.class_weights(rows)


def zscore_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_with_split(spark, tables_dir)
    stats = tr.fit_standardizer(rows.where(F.col("split") == "train"))
    z = tr.apply_standardizer(rows.select("machine_id", "window_start", "split", "risk_label", *MODEL_FEATURES),
                              stats)
    return z.select("machine_id", "window_start", "split", "risk_label", *MODEL_FEATURES)


def pca_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratios = tr.pca_explained(training_set_build(spark, tables_dir))
    return spark.createDataFrame(ratios, "component int, explained_variance_ratio double, cumulative double")


def feature_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.feature_density(training_set_build(spark, tables_dir))


def background_sample(spark: SparkSession, tables_dir: str, seed: int = tr.DEFAULT_SEED) -> DataFrame:
    rows = training_with_split(spark, tables_dir, seed).where(F.col("split") == "train")
    return tr.background_sample(rows, 100, seed)
