"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from sheetpulse.plans import catalog
from sheetpulse.plans.sql import reference_sql

TABLES = ["sheet_polls", "feeds", "alert_log", "daily_history", "summary_history", "country_aliases", "channels"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duckdb(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    want = _duckdb(tables_dir, reference_sql()[name])
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(catalog, name)(spark, tables_dir).collect())
    assert sum(want.values()) > 0
    assert got == want
