"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from jobledger import jobs
from jobledger.operators import quality
from jobledger.plans import  margin

TABLES = ("work_orders", "labor", "materials", "trips", "zone_floors")


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def test_gross_margin_is_sorted(spark, sf001):
    rows = jobs.gross_margin(spark, sf001).collect()
    keys = [(-r.margen_bruto, r.cod_incidencia) for r in rows]
    assert keys == sorted(keys)
