"""Every shipped SQL statement agrees with its Spark query on the shared tables."""

import os

import duckdb
import pytest

from smogmap.plans import jobs
from smogmap.plans.compare import frames_match
from smogmap.plans.oracle import oracle_queries
from smogmap.schemas import TABLES

NAMES = sorted(oracle_queries())


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def cons(data_root):
    return {d: _duck(os.path.join(data_root, d)) for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, cons, folder, name):
    expected = cons[folder].execute(oracle_queries()[name]).df()
    got = getattr(jobs, name)(spark, os.path.join(data_root, folder)).toPandas()
    ok, msg = frames_match(got, expected, rel=1e-7, abs_=1e-7)
    assert ok, msg
