"""Run-to-failure text file jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import engine_life
from ironwatch.operators.training import in_fixed_order
from ironwatch.session import materialize
from ironwatch.sources import cmapss
from ironwatch.sources.tables import read


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "engine_text_lines")


def cmapss_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cmapss.parse_engine_lines(_lines(spark, tables_dir))


def cmapss_sensor_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cmapss.extract_sensor(_lines(spark, tables_dir))


def rul_truth_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cmapss.read_rul_truth(_lines(spark, tables_dir))


def cmapss_rul_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cmapss.train_labels(cmapss_text_parse(spark, tables_dir))


def test_rul_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cmapss.test_labels(cmapss_text_parse(spark, tables_dir), rul_truth_read(spark, tables_dir))


def engine_life_benchmark_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn remaining life from the training engines and predict it for every test engine at its last cycle, next to the
    true one.  With ``output_dir``, the model, its statistics and feature list, and the errors are written there."""
    parsed = cmapss_text_parse(spark, tables_dir)
    lives = cmapss.train_labels(parsed).select(*engine_life.UNIT, "line_no", "rul")
    train = engine_life.one_row_per_cycle(parsed.where("kind = 'train'").join(lives, [*engine_life.UNIT, "line_no"]))
    statistics = materialize(engine_life.condition_statistics(train))
    features = in_fixed_order(engine_life.wear_features(train, statistics), [*engine_life.UNIT, "cycle"])
    test = engine_life.wear_features(engine_life.one_row_per_cycle(parsed.where("kind = 'test'")), statistics)
    last = test.groupBy(*engine_life.UNIT).agg(F.max_by(F.struct("cycle", *engine_life.FEATURES[1:]), "cycle").alias("_l"))
    judged = last.select(*engine_life.UNIT, "_l.*").join(rul_truth_read(spark, tables_dir), engine_life.UNIT)
    if not features.take(1):
        return judged.select(*engine_life.UNIT, F.col("cycle").alias("last_cycle"), "true_rul",
                             F.lit(0.0).alias("predicted_rul")).limit(0)
    model = engine_life.fit(features)
    found = model.transform(judged).select(*engine_life.UNIT, F.col("cycle").alias("last_cycle"), "true_rul",
                                           F.greatest("prediction", F.lit(0.0)).alias("predicted_rul"))
    if output_dir:
        model.save(f"{output_dir}/model")
        statistics.write.parquet(f"{output_dir}/statistics")
        spark.createDataFrame([(f,) for f in engine_life.FEATURES], "feature string").coalesce(1) \
            .write.json(f"{output_dir}/features")
        life_errors(found).write.json(f"{output_dir}/errors")
    return found


def failure_warning_backtest(spark: SparkSession, tables_dir: str, threshold: float = 0.70, output_dir: str | None = None
                             ) -> DataFrame:
    """When the risk alarm would have come for every training engine, judged by what other engines teach.  With
    ``output_dir``, the probability of every cycle and a summary for each FD number are written there."""
    parsed = cmapss_text_parse(spark, tables_dir).where("kind = 'train'")
    labels = cmapss.train_labels(parsed).select(*engine_life.UNIT, "line_no", "risk_label")
    rows = engine_life.one_row_per_cycle(parsed.join(labels, [*engine_life.UNIT, "line_no"]))
    judged = materialize(engine_life.risk_without_own_rows(rows))
    found = engine_life.first_warnings(judged, threshold)
    if output_dir:
        judged.write.parquet(f"{output_dir}/probabilities")
        found.groupBy("fd").agg(F.count(F.when(F.col("lead_cycles").isNull(), 1)).alias("units_without_warning"),
                                F.median("lead_cycles").alias("median_lead")).write.json(f"{output_dir}/summary")
    return found


def life_errors(found: DataFrame) -> DataFrame:
    """RMSE, MAE and R² of predicted lives for each FD number, and overall where ``fd`` is null."""
    error = F.col("predicted_rul") - F.col("true_rul")
    return found.rollup("fd").agg(
        F.count(F.lit(1)).alias("units"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("_mse"), F.var_pop("true_rul").alias("_var")) \
        .select("fd", "units", "rmse", "mae", F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"))


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
_CLEAN = r"regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_WHOLE = r"'^[+-]?[0-9]+$'"
_FILE = r"""regexp_extract(file_name, '^(.*)/[^/]+$', 1) AS fleet,
       regexp_extract(regexp_extract(file_name, '([^/]+)$', 1), '^(train|test|RUL)_', 1) AS kind,
       CAST(regexp_extract(regexp_extract(file_name, '([^/]+)$', 1), 'FD0*([0-9]+)', 1) AS INTEGER) AS fd"""

_SENSOR_COLS = ", ".join(f"CAST(tok[{i + 3}] AS DOUBLE) AS {c}" for i, c in enumerate(cmapss.SETTINGS + cmapss.SENSORS))

CMAPSS_TEXT_PARSE_SQL = f"""
WITH t AS (SELECT {_FILE}, line_no, string_split_regex({_CLEAN}, '[ \t]+') AS tok FROM engine_text_lines)
SELECT fleet, fd, kind, line_no, CAST(tok[1] AS INTEGER) AS unit, CAST(tok[2] AS INTEGER) AS cycle, {_SENSOR_COLS}
FROM t
WHERE kind IN ('train', 'test') AND len(tok) >= 26 AND regexp_matches(tok[1], {_WHOLE})
  AND regexp_matches(tok[2], {_WHOLE}) AND list_bool_and([regexp_matches(x, {_NUM}) FOR x IN tok[3:26]])
"""

RUL_TRUTH_READ_SQL = f"""
WITH t AS (SELECT {_FILE}, line_no, {_CLEAN} AS v FROM engine_text_lines)
SELECT fleet, fd, line_no AS unit, CAST(v AS INTEGER) AS true_rul FROM t
WHERE kind = 'RUL' AND regexp_matches(v, {_WHOLE})
"""

CMAPSS_RUL_LABELS_SQL = f"""
WITH p AS ({CMAPSS_TEXT_PARSE_SQL}),
m AS (SELECT fleet, fd, unit, max(cycle) AS max_cycle FROM p WHERE kind = 'train' GROUP BY ALL)
SELECT p.fleet, p.fd, p.line_no, p.unit, p.cycle, m.max_cycle, m.max_cycle - p.cycle AS rul,
       CAST(m.max_cycle - p.cycle <= 30 AS INTEGER) AS risk_label
FROM p JOIN m USING (fleet, fd, unit) WHERE p.kind = 'train'
"""

TEST_RUL_LABELS_SQL = f"""
WITH p AS ({CMAPSS_TEXT_PARSE_SQL}), r AS ({RUL_TRUTH_READ_SQL}),
m AS (SELECT fleet, fd, unit, max(cycle) AS last_cycle FROM p WHERE kind = 'test' GROUP BY ALL)
SELECT p.fleet, p.fd, p.line_no, p.unit, p.cycle, r.true_rul + m.last_cycle - p.cycle AS rul,
       CAST(r.true_rul + m.last_cycle - p.cycle <= 30 AS INTEGER) AS risk_label
FROM p JOIN m USING (fleet, fd, unit) JOIN r USING (fleet, fd, unit) WHERE p.kind = 'test'
"""

CMAPSS_SENSOR_EXTRACT_SQL = f"""
WITH t AS (SELECT {_FILE}, line_no, string_split_regex({_CLEAN}, '[ \t]+') AS tok FROM engine_text_lines)
SELECT fleet, fd, line_no, CAST(tok[1] AS INTEGER) AS machine_id, CAST(tok[2] AS INTEGER) AS cycle,
       CAST(tok[7] AS DOUBLE) AS pressure, CAST(tok[8] AS DOUBLE) AS temperature, CAST(tok[9] AS DOUBLE) AS speed
FROM t
WHERE kind = 'train' AND len(tok) >= 9 AND regexp_matches(tok[1], {_WHOLE}) AND regexp_matches(tok[2], {_WHOLE})
  AND regexp_matches(tok[7], {_NUM}) AND regexp_matches(tok[8], {_NUM}) AND regexp_matches(tok[9], {_NUM})
"""
