"""Who taught and who studied in each teaching group, as validity intervals.

Both tables are rebuilt whole on each run from dated points: distinct
(group, person, date) triples are cut into islands wherever the person is
absent from the group for more than ``gap_days``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.operators.temporal import date_islands


def staff_assignment_points(core_lessons: DataFrame, core_lesson_staff: DataFrame, core_timetable: DataFrame) -> DataFrame:
    regular = core_lessons.filter(~F.col("is_replacement")).select("lesson_id", "schedule_id", "lesson_date")
    return (
        regular.join(core_lesson_staff.select("lesson_id", "staff_id"), "lesson_id")
        .join(core_timetable.select("schedule_id", "group_id"), "schedule_id")
        .filter(F.col("group_id").isNotNull())
        .select("group_id", "staff_id", "lesson_date")
    )


def staff_assignments(core_lessons: DataFrame, core_lesson_staff: DataFrame, core_timetable: DataFrame,
                      cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Intervals in which a teacher taught a group, from regular (non-replacement) lessons."""
    pts = staff_assignment_points(core_lessons, core_lesson_staff, core_timetable)
    return date_islands(pts, ["group_id", "staff_id"], "lesson_date", cfg.gap_days)


def membership_points(raw_attendance: DataFrame, core_lessons: DataFrame, core_timetable: DataFrame,
                      core_students: DataFrame) -> DataFrame:
    """(group, student, lesson date) from raw attendance of any status, dated by the lesson."""
    a = raw_attendance.select("student_id", "lesson_id").join(
        core_students.select("student_id"), "student_id", "left_semi"
    )
    return (
        a.join(core_lessons.select("lesson_id", "schedule_id", "lesson_date"), "lesson_id")
        .join(core_timetable.select("schedule_id", "group_id"), "schedule_id")
        .filter(F.col("group_id").isNotNull())
        .select("group_id", "student_id", "lesson_date")
    )


def student_memberships(raw_attendance: DataFrame, core_lessons: DataFrame, core_timetable: DataFrame,
                        core_students: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Intervals in which a known student was in a group; replacement lessons count."""
    pts = membership_points(raw_attendance, core_lessons, core_timetable, core_students)
    return date_islands(pts, ["group_id", "student_id"], "lesson_date", cfg.gap_days)
