"""Remaining life of engines from their run-to-failure records.

Sensors answer to the operating condition (altitude, speed and throttle) more than to wear.  Readings are therefore
scaled within each condition, with the statistics of the training engines, and smoothed over the last cycles; what is
left is wear, and a forest learns the remaining life from it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironwatch.operators.training import in_fixed_order
from ironwatch.session import materialize
from ironwatch.sources.cmapss import SENSORS, SETTINGS

UNIT = ["fleet", "fd", "unit"]
#: Cycles that a smoothed reading covers.
SMOOTHED = 10
#: Remaining life that counts as new: wear does not show earlier.
LONGEST = 125
FEATURES = ["cycle", *[f"{s}_level" for s in SENSORS]]


def one_row_per_cycle(rows: DataFrame) -> DataFrame:
    """Repeated lines of a unit's cycle give one row, that of the smallest line number."""
    columns = [c for c in rows.columns if c not in (*UNIT, "cycle")]
    return rows.groupBy(*UNIT, "cycle").agg(F.min_by(F.struct(*columns), "line_no").alias("_r")).select(*UNIT, "cycle", "_r.*")


def _condition() -> F.Column:
    return F.concat_ws("|", *[F.round(F.col(s) / step).cast("long") for s, step in zip(SETTINGS, (1, 0.1, 10))])


def condition_statistics(train: DataFrame) -> DataFrame:
    """Mean and deviation of every sensor in each operating condition of the training rows."""
    return train.groupBy(_condition().alias("condition")).agg(
        *[F.avg(s).alias(f"{s}_mean") for s in SENSORS], *[F.stddev_pop(s).alias(f"{s}_std") for s in SENSORS])


def wear_features(rows: DataFrame, statistics: DataFrame) -> DataFrame:
    """FEATURES of each row from the last SMOOTHED cycles of its unit up to it.  A sensor that does not vary in a
    condition, or a condition that training has not seen, adds nothing."""
    scaled = rows.withColumn("condition", _condition()).join(statistics, "condition", "left")
    scaled = scaled.withColumns({s: F.coalesce(F.when(F.col(f"{s}_std") > 1e-9, (F.col(s) - F.col(f"{s}_mean"))
                                                      / F.col(f"{s}_std")), F.lit(0.0)) for s in SENSORS})
    # a unit is one engine, with some hundreds of cycles
    recent = Window.partitionBy(*UNIT).orderBy("cycle").rowsBetween(1 - SMOOTHED, Window.currentRow)
    return scaled.select(*[c for c in rows.columns if c not in SENSORS],
                         *[F.avg(s).over(recent).alias(f"{s}_level") for s in SENSORS])


def fit(train: DataFrame, trees: int = 60, depth: int = 8, seed: int = 42) -> PipelineModel:
    """Learn ``rul``, LONGEST at most, from FEATURES."""
    rows = train.withColumn("label", F.least(F.col("rul"), F.lit(LONGEST)).cast("double"))
    forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def risk_without_own_rows(rows: DataFrame, folds: int = 5, trees: int = 40, depth: int = 7, seed: int = 42) -> DataFrame:
    """UNIT, ``cycle`` and ``p``, the probability that the engine fails within the horizon of ``risk_label``.

    Units fall into ``folds`` groups, and a group is judged by a classifier, and by statistics of the conditions, that
    have seen none of its rows.  Features look back only, so ``p`` is what would have been known at that cycle.  Where
    nothing can be learned from the other groups it is null."""
    # one row for each engine; numbering them gives every group its share even when there are few
    units = rows.select(*UNIT).distinct().withColumn("fold", F.pmod(F.row_number().over(
        Window.orderBy(F.xxhash64(*UNIT, F.lit(seed)), *UNIT)), F.lit(folds)))
    rows = materialize(rows.join(F.broadcast(units), UNIT))
    judged = None
    for fold in range(folds):
        others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        statistics = materialize(condition_statistics(others))
        found = wear_features(own, statistics)
        if others.select("risk_label").distinct().count() == 2:
            train = in_fixed_order(wear_features(others, statistics), [*UNIT, "cycle"])
            forest = RandomForestClassifier(labelCol="risk_label", numTrees=trees, maxDepth=depth, seed=seed)
            model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(train)
            found = model.transform(found).withColumn("p", vector_to_array("probability")[1])
        else:
            found = found.withColumn("p", F.lit(None).cast("double"))
        found = found.select(*UNIT, "cycle", "p")
        judged = found if judged is None else judged.unionByName(found)
    return judged


def first_warnings(judged: DataFrame, threshold: float = 0.70) -> DataFrame:
    """For each unit its ``last_cycle``, the first cycle at which ``p`` has reached ``threshold`` twice in a row, and how
    many cycles before the last that was."""
    unit = Window.partitionBy(*UNIT).orderBy("cycle")
    twice = (F.col("p") >= threshold) & (F.lag("p").over(unit) >= threshold)
    found = judged.withColumn("warns", twice).groupBy(*UNIT).agg(
        F.max("cycle").alias("last_cycle"), F.min(F.when(F.col("warns"), F.col("cycle"))).alias("warning_cycle"))
    return found.withColumn("lead_cycles", F.col("last_cycle") - F.col("warning_cycle"))
