"""Spark results against DuckDB SQL over the same raw tables."""

import os
from datetime import datetime, timezone

import duckdb
import pytest

from fixturehouse import oracles, warehouse

TABLES = ("run_ledger", "id_lists", "event_calls", "market_calls")


def _norm(v):
    if isinstance(v, datetime):
        return (v if v.tzinfo else v.replace(tzinfo=timezone.utc)).astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, test_data_dir):
    path = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(oracles.SQL_FILES))
def test_query_matches_sql(spark, folder, name):
    got = getattr(warehouse, name)(spark, folder)
    cols = got.columns
    expected = _duck(folder).execute(f"SELECT {', '.join(cols)} FROM ({oracles.sql(name)})").fetchall()
    assert _rows(got.collect()) == _rows(expected)
