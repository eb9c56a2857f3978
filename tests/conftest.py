"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001 / sf0.01 / sf0.1 / odd table sets comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from ironwatch.session import build_session
from ironwatch.sources.tables import TABLES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("ironwatch-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.sql.execution.arrow.pyspark.enabled": "true",
                                   "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ironwatch-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(out[c]) or pd.api.types.is_integer_dtype(out[c]):
            out[c] = out[c].astype("float64")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: v if v is None or isinstance(v, str) else (
                None if (isinstance(v, float) and np.isnan(v)) else v))
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Row-set equality (order ignored), floats compared with a relative tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected)
    cols = list(g.columns)
    key = lambda df: df.assign(**{c: df[c].astype(str) for c in cols}).sort_values(cols).index
    g = g.loc[key(g)].reset_index(drop=True)
    e = e.loc[key(e)].reset_index(drop=True)
    for c in cols:
        gs, es = g[c], e[c]
        if pd.api.types.is_float_dtype(gs) and pd.api.types.is_float_dtype(es):
            both_nan = gs.isna() & es.isna()
            close = np.isclose(gs.fillna(0).to_numpy(), es.fillna(0).to_numpy(), rtol=rel, atol=1e-9)
            bad = ~(both_nan | (close & (gs.isna() == es.isna())))
            assert not bad.any(), f"column {c}: {g[bad].head(5)} vs {e[bad].head(5)}"
        else:
            bad = ~((gs == es) | (gs.isna() & es.isna()))
            assert not bad.any(), f"column {c}: {g[bad].head(5).to_dict('records')} vs " \
                                  f"{e[bad].head(5).to_dict('records')}"


def compare_with_sql(spark_df, sql: str, tables_dir: str) -> None:
    expected = duck(tables_dir).execute(sql).df()
    got = spark_df.toPandas()
    assert_same_rows(got, expected)
