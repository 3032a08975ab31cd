"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from starweave.session import local_session

TABLES = ["order_lines", "late_lines", "retractions", "product_updates", "customer_updates", "order_updates", "late_feed"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="starweave-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starweave-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(df, con, sql):
    got = canon(df.collect())
    want = canon(con.sql(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
