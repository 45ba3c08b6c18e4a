"""Queries compared with their reference SQL, run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from classledger.jobs import core as core_jobs
from classledger.jobs import operations as ops
from classledger.jobs import raw as raw_jobs
from classledger.jobs import reports as report_jobs
from classledger.plans.sql_reference import reference_sql
from classledger.sources.tables import FEED_TABLES

QUERIES = {
    "ingest_attendance": raw_jobs.ingest_attendance,
    "ingest_marks_current": raw_jobs.ingest_marks_current,
    "core_lessons": core_jobs.core_lessons,
    "calendar_buckets": report_jobs.calendar_buckets,
    "missing_days": ops.missing_days,
}


def norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(root: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_query_matches_reference_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    sql = reference_sql()[name]
    df = QUERIES[name](spark, root)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = duck_rows(root, sql, df.columns)
    assert sum(got.values()) == sum(want.values())
    assert got == want


def test_every_reference_sql_is_tested():
    assert set(reference_sql()) <= set(QUERIES)
