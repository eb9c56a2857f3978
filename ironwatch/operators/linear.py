"""A fitted linear model as a plain table of terms, and scoring from that table alone.

Each feature has the mean and scale that it is standardised with and the coefficient of the result; ``intercept`` has
mean 0 and scale 1.  Any system that can add and multiply can score with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators.ml import FittedClassifier, linear_parameters
from ironwatch.schemas import require_columns

INTERCEPT = "intercept"


def terms(spark: SparkSession, fitted: FittedClassifier) -> DataFrame:
    """``term``, ``mean``, ``scale`` and ``coefficient`` of a fitted logistic regression."""
    means, scales, coefficients, intercept = linear_parameters(fitted)
    rows = [*zip(fitted.features, means, scales, coefficients), (INTERCEPT, 0.0, 1.0, intercept)]
    return spark.createDataFrame(rows, "term string, mean double, scale double, coefficient double")


def score(rows: DataFrame, table: DataFrame, out: str = "p") -> DataFrame:
    """``rows`` with the probability of label 1; a null feature counts as 0, a missing one is an error naming it."""
    model = {t["term"]: t for t in table.collect()}  # one row for each feature
    features = [t for t in model if t != INTERCEPT]
    require_columns(rows, features, "model input")
    total = F.lit(model[INTERCEPT]["coefficient"])
    for name in features:
        t = model[name]
        value = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        total = total + F.lit(t["coefficient"]) * (value - F.lit(t["mean"])) / F.lit(t["scale"])
    return rows.withColumn(out, 1 / (1 + F.exp(-total)))
