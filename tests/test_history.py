"""Histories over all loads against the facts rebuilt after each load."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from classledger.operators.temporal import leading_versions
from classledger.plans import core, history, raw
from classledger.plans.model import School
from classledger.session import new_run_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def school(spark, data_dir, request):
    return School.from_root(spark, f"{data_dir}/{request.param}", stage_dir=new_run_dir(spark, "history-test"))


def some_loads(feed):
    """A few loads spread over the year and the last ones in a row."""
    days = sorted(r[0] for r in feed.select("fetch_day").distinct().collect())
    return sorted({*days[::max(len(days) // 3, 1)], *days[-3:]})


def test_leading_version_per_time(spark):
    d = lambda n: dt.date(2026, 1, n)
    rows = [("a", 1, d(1), d(9)), ("a", 5, d(3), d(5)), ("a", 3, d(4), None), ("b", 1, d(2), d(3)), ("b", 2, d(6), None)]
    df = spark.createDataFrame(rows, "k string, v int, valid_from date, valid_to date")
    got = leading_versions(df, ["k"], ["v"]).collect()
    for key in "ab":
        for day in range(1, 12):
            want = max((v for k, v, f, t in rows if k == key and f <= d(day) and (t is None or d(day) < t)), default=None)
            here = [r.v for r in got if r.k == key and r.valid_from <= d(day) and (r.valid_to is None or d(day) < r.valid_to)]
            assert here == ([] if want is None else [want])


def test_mark_changes_match_facts_after_each_load(school):
    loads = some_loads(school.feeds.marks)
    feed = school.feeds.marks.filter(F.col("fetch_day").isin(loads))
    before, want = {}, set()
    for day in loads:
        landed = raw.land_marks_current(feed.filter(F.col("fetch_day") <= F.lit(day)), school.cfg)
        fact = core.current_marks(landed, school.students, school.teaching_groups, school.work_forms, school.cfg)
        now = {(r.mark_id, r.lesson_date): r for r in fact.collect()}
        for key in before.keys() | now.keys():
            old, new = before.get(key), now.get(key)
            if old != new:
                kind = "inserted" if old is None else "deleted" if new is None else "updated"
                want.add((day, *key, kind, old and old.value, new and new.value, old and old.weight_pct, new and new.weight_pct))
        before = now
    h = history.mark_history(feed, school.students, school.teaching_groups, school.work_forms, school.cfg)
    got = [tuple(r) for r in history.mark_changes(h).collect()]
    assert len(want) > 0
    assert len(got) == len(set(got)) and set(got) == want


def test_register_completion_matches_facts_after_each_load(school):
    loads = some_loads(school.feeds.attendance)
    feed = school.feeds.attendance.filter(F.col("fetch_day").isin(loads))
    completed, final = {}, {}
    for day in loads:
        landed = raw.land_attendance(feed.filter(F.col("fetch_day") <= F.lit(day)))
        fact = core.attendance_events(landed, school.students, school.lessons, school.subjects, school.cfg)
        final = defaultdict(list)
        for r in fact.select("lesson_id", "status_code").collect():
            final[r.lesson_id].append(r.status_code)
        for lesson in completed.keys() | final.keys():
            filled = bool(final.get(lesson)) and 0 not in final[lesson]
            completed[lesson] = (completed.get(lesson) or day) if filled else None
    events = history.attendance_history(feed, school.students, school.lessons)
    rows = history.register_completion(events, school.lessons, school.lesson_staff, school.staff).collect()
    assert len(rows) == len(final) > 0
    assert {r.lesson_id: r.completed_on for r in rows} == {k: completed[k] for k in final}
    assert all(r.days_open == (r.completed_on - r.lesson_date).days for r in rows if r.completed_on)
