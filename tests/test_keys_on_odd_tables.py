"""Every layer keeps its key unique and non-NULL on tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from classledger.plans.model import School
from classledger.session import new_run_dir

KEYS = {
    "raw_attendance": ["id", "attendance_date"],
    "raw_timetable": ["lesson_id", "lesson_date"],
    "raw_marks_current": ["id", "mark_date"],
    "raw_marks_final": ["id", "created_date"],
    "subjects": ["subject_id"],
    "work_forms": ["form_id"],
    "students": ["student_id"],
    "staff": ["email"],
    "parents": ["email"],
    "classes": ["class_code"],
    "teaching_groups": ["group_id"],
    "timetable": ["schedule_id"],
    "lessons": ["lesson_id"],
    "lesson_staff": ["lesson_id", "staff_id"],
    "attendance_events": ["attendance_id"],
    "current_marks": ["mark_id"],
    "final_marks": ["final_mark_id"],
    "staff_assignments": ["group_id", "staff_id", "valid_from"],
    "student_memberships": ["group_id", "student_id", "valid_from"],
    "lesson_register": ["lesson_id"],
    "assessment_lessons": ["report_date", "group_id", "lesson_date"],
}


@pytest.fixture(scope="module")
def school(spark, odd):
    return School.from_root(spark, odd, stage_dir=new_run_dir(spark, "keys-test"))


@pytest.mark.parametrize("table", sorted(KEYS))
def test_key_is_unique_and_filled(school, table):
    df = getattr(school, table)
    keys = KEYS[table]
    assert df.filter(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0
    assert df.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_memberships_do_not_overlap_and_respect_gap(school):
    m = school.student_memberships
    rows = m.collect()
    by_owner = {}
    for r in rows:
        by_owner.setdefault((r.group_id, r.student_id), []).append((r.valid_from, r.valid_to))
    for ivs in by_owner.values():
        ivs.sort()
        for (a_from, a_to), (b_from, _) in zip(ivs, ivs[1:]):
            assert a_from <= a_to < b_from
            assert (b_from - a_to).days > 14
