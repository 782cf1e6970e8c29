"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from loanlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="loanlake-tests", shuffle_partitions=8,
                            extra={"spark.loanlake.work.dir": f"{work}/work",
                                   "spark.sql.warehouse.dir": f"{work}/warehouse"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_connection(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("loan_extract", "payment_updates", "city_demo", "charge_off_ledger"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = normalize_rows(spark_rows), normalize_rows(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from DuckDB"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{label}: column count differs: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-6, abs_tol=1e-9), f"{label}: {x} != {y}"
            else:
                assert u == w, f"{label}: {x} != {y}"
