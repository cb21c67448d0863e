"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from ledgerline.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_ROOT, "sf0.001")
SF_MID = os.path.join(DATA_ROOT, "sf0.01")

TABLES = (
    "budget_lines",
    "holdout_lines",
    "budget_uploads",
    "predictions",
    "label_catalog",
    "class_weights",
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = build_session(
        "local[8]",
        8,
        extra={
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerline-out-")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "tolist"):
        return tuple(_normal(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, (bool,)):
        return bool(value)
    if pd.isna(value) if not isinstance(value, (str, bytes)) else False:
        return None
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6):
    """Compare a Spark result with a DuckDB result, ignoring row order."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a = rows_of(got, columns)
    b = rows_of(expected, columns)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
