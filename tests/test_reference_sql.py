"""Each query with a reference statement must return the same rows as DuckDB."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from caretrail import sql as refsql
from caretrail.plans import catalog
from caretrail.schemas import RAW_TABLES
from tests.conftest import data_dir


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    folder = data_dir(request.param)
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con, folder
    con.close()


@pytest.mark.parametrize("name", refsql.names())
def test_query_matches_reference_sql(spark, duck, name):
    con, folder = duck
    got = getattr(catalog, name)(spark, folder)
    cols = got.columns
    spark_rows = sorted((tuple(_norm(r[c]) for c in cols) for r in got.collect()), key=repr)
    result = con.execute(refsql.statement(name))
    names = [d[0] for d in result.description]
    index = [names.index(c) for c in cols]
    duck_rows = sorted((tuple(_norm(r[i]) for i in index) for r in result.fetchall()), key=repr)
    assert spark_rows == duck_rows
