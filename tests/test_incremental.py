"""One load applied to stored tables equals landing all loads at once; a repeated load changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from classledger.plans import incremental, raw
from classledger.session import new_run_dir
from classledger.sinks import read_back, write_monthly
from classledger.sources.tables import read_table

CASES = {
    "attendance": ("attendance_feed", raw.land_attendance, incremental.apply_attendance_load, "attendance_date"),
    "timetable": ("timetable_feed", raw.land_timetable, incremental.apply_timetable_load, "lesson_date"),
    "marks": ("mark_feed", raw.land_marks_current, incremental.apply_marks_load, "mark_date"),
}


def hashable(v):
    return tuple(sorted(v.items())) if isinstance(v, dict) else v


def content(df):
    cols = sorted(c for c in df.columns if c not in ("month", "ingested_at", "batch_id"))
    return Counter(tuple(hashable(v) for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("as_of", [dt.date(2026, 1, 4), dt.date(2025, 11, 12)])
@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_one_load_equals_full_landing(spark, request, tables, case, as_of):
    root = request.getfixturevalue(tables)
    table, land, apply, date_col = CASES[case]
    feed = read_table(spark, root, table)
    run = new_run_dir(spark, "incremental-test")
    write_monthly(land(feed.filter(F.col("fetch_day") < F.lit(as_of))), f"{run}/t", date_col)
    load = feed.filter(F.col("fetch_day") == F.lit(as_of))
    apply(spark, f"{run}/t", load, f"{run}/s1")
    want = content(land(feed.filter(F.col("fetch_day") <= F.lit(as_of))))
    assert content(read_back(spark, f"{run}/t")) == want
    apply(spark, f"{run}/t", load, f"{run}/s2")
    assert content(read_back(spark, f"{run}/t")) == want
