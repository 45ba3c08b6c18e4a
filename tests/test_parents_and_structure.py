"""Parent digest, absence alerts and the structure kept between workbooks, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from classledger.plans import students
from classledger.plans.model import School
from classledger.plans.structure import read_structure, structure_changes
from classledger.session import new_run_dir


def monday(day):
    return day - dt.timedelta(days=day.weekday())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_parent_digest(spark, data_dir, folder):
    s = School.from_root(spark, f"{data_dir}/{folder}", stage_dir=new_run_dir(spark, "digest-test"))
    names = {r.student_id: f"{r.last_name} {r.first_name}" for r in s.students.collect()}
    email = {r.parent_id: r.email for r in s.parents.collect()}
    family = defaultdict(set)
    for r in s.student_parents.collect():
        family[r.student_id].add(email[r.parent_id])
    told = defaultdict(lambda: [0, 0, []])
    for r in s.attendance_events.collect():
        if r.status_code in (2, 6, 7):
            told[monday(r.attendance_date), r.student_id][0 if r.status_code == 7 else 1] += 1
    entered = F.unix_seconds("created_at_src").alias("entered")
    for r in s.current_marks.select("*", entered).collect():
        if r.entered is not None and r.assessment is not None:
            day = dt.datetime.fromtimestamp(r.entered, ZoneInfo(s.cfg.zone)).date()
            told[monday(day), r.student_id][2].append((r.lesson_date or dt.date.min, r.mark_id, (r.lesson_date, r.group_name_snapshot, r.assessment)))
    want = defaultdict(list)
    for (week, student), (absent, late, marks) in sorted(told.items()):
        for parent in family[student]:
            want[week, parent].append((student, names[student], absent, late, [m for *_, m in sorted(marks, key=lambda m: m[:2])]))
    got = students.parent_digest(s.attendance_events, s.current_marks, s.students, s.student_parents, s.parents).collect()
    assert len(got) == len(want) > 0
    assert {(r.week_start, r.parent_email): [(*c[:4], [tuple(m) for m in c.marks]) for c in r.children] for r in got} == want
