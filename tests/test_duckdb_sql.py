"""Every query with a DuckDB restatement returns the same rows as the Spark job."""

import datetime
import decimal

import duckdb
import pytest

from salesmart import jobs
from salesmart.plans.duckdb_sql import DUCKDB_SQL


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in ("customers", "stores", "products", "orders", "order_items"):
        con.execute(f"CREATE VIEW stg_{t} AS SELECT * FROM read_parquet('{small_dir}/stg_{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_matches_duckdb(spark, duck, small_dir, name):
    spark_rows = _rows(getattr(jobs, name)(spark, small_dir).collect())
    duck_rows = _rows(duck.execute(DUCKDB_SQL[name]).fetchall())
    assert spark_rows == duck_rows
