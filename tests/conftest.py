"""Shared fixtures: one local Spark session, the test-data folder and DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from atelier.session import apply_recommended_conf
from atelier.sources.staging import TABLES


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="atelier-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("atelier-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    apply_recommended_conf(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the staging tables under ``root`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime):
        return ("d", v.date())
    if isinstance(v, Decimal):
        return ("n", v)
    return ("v", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((v is None, round(v, 6) if v is not None and not math.isnan(v) else 0.0))
        else:
            out.append((v is None, str(v) if v is not None else ""))
    return out


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    """Compare two row lists as multisets (or in order); floats with a relative tolerance."""
    a = [[_norm(v) for v in r] for r in actual]
    e = [[_norm(v) for v in r] for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"row {i}: width {len(ra)} != {len(re)}"
        for (ka, va), (ke, ve) in zip(ra, re):
            if va is None or ve is None:
                assert va is None and ve is None, f"row {i}: {ra} != {re}"
            elif ka == "f" or ke == "f":
                assert math.isclose(float(va), float(ve), rel_tol=1e-9, abs_tol=1e-12), f"row {i}: {ra} != {re}"
            else:
                assert va == ve, f"row {i}: {ra} != {re}"
