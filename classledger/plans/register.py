"""Attendance-register and assessment report datasets.

The lesson register and the assessment lessons are the two base datasets;
every report is a filter or aggregate over them. Both resolve group members
on (group, date) pairs rather than on lessons, so the interval join runs once
per group and day however many lessons the group has that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.config import DEFAULT, UNKNOWN_PROGRAMME, SchoolConfig
from classledger.functions.dates import is_school_day, local_date, week_monday
from classledger.functions.values import percent
from classledger.operators.aggregates import modal_value
from classledger.operators.ranking import latest_per_key, pick_best
from classledger.operators.temporal import valid_on

REGISTER_COLS = (
    "report_date", "programme_code", "programme_name", "lesson_id", "group_name", "lesson_start", "lesson_finish",
    "staff_id", "staff_name", "staff_email", "cnt_unmarked", "students_expected", "events_total",
)


def full_rule() -> Column:
    """Incomplete register: an unmarked student or fewer attendance rows than members."""
    return (F.col("cnt_unmarked") > 0) | (F.col("events_total") < F.col("students_expected"))


def narrow_rule() -> Column:
    """Incomplete register counting unmarked students only."""
    return F.col("cnt_unmarked") > 0


def lesson_teachers(lesson_staff: DataFrame, staff: DataFrame) -> DataFrame:
    """One teacher per lesson: primary first, then the lowest staff id."""
    j = lesson_staff.join(staff.select("staff_id", "staff_name", F.col("email").alias("staff_email")), "staff_id")
    return pick_best(j, ["lesson_id"], [F.col("is_primary").desc(), F.col("staff_id")]).select(
        "lesson_id", "staff_id", "staff_name", "staff_email"
    )


def lesson_register(lessons: DataFrame, timetable: DataFrame, groups: DataFrame, memberships: DataFrame,
                    students: DataFrame, events: DataFrame, lesson_staff: DataFrame, staff: DataFrame,
                    programmes: DataFrame, d_from=None, d_to=None) -> DataFrame:
    """One row per lesson with its modal programme, teacher, expected students, events and unmarked count."""
    l = lessons
    if d_from is not None:
        l = l.filter(F.col("lesson_date") >= F.lit(d_from))
    if d_to is not None:
        l = l.filter(F.col("lesson_date") <= F.lit(d_to))
    l = (
        l.select("lesson_id", "schedule_id", "lesson_date", "lesson_start", "lesson_finish")
        .join(timetable.select("schedule_id", "group_id"), "schedule_id")
        .join(groups.select("group_id", "group_name"), "group_id")
    )
    days = l.select("group_id", "lesson_date").distinct()
    members = valid_on(days, memberships.select("group_id", "student_id", "valid_from", "valid_to"), "group_id", "lesson_date")
    members = members.select("group_id", "lesson_date", "student_id")
    expected = members.groupBy("group_id", "lesson_date").agg(F.count(F.lit(1)).alias("students_expected"))
    with_prog = members.join(students.select("student_id", "programme_code"), "student_id")
    prog = modal_value(with_prog, ["group_id", "lesson_date"], "programme_code", count_nulls=False)
    counts = events.groupBy("lesson_id").agg(
        F.count(F.lit(1)).alias("events_total"), F.count_if(F.col("status_code") == 0).alias("cnt_unmarked")
    )
    out = (
        l.join(prog, ["group_id", "lesson_date"])
        .join(programmes, "programme_code")
        .join(expected, ["group_id", "lesson_date"], "left")
        .join(lesson_teachers(lesson_staff, staff), "lesson_id", "left")
        .join(counts, "lesson_id", "left")
    )
    return out.select(
        F.col("lesson_date").alias("report_date"), "programme_code", "programme_name", "lesson_id", "group_name",
        "lesson_start", "lesson_finish", "staff_id", "staff_name", "staff_email",
        F.coalesce("cnt_unmarked", F.lit(0)).cast("bigint").alias("cnt_unmarked"),
        F.coalesce("students_expected", F.lit(0)).cast("bigint").alias("students_expected"),
        F.coalesce("events_total", F.lit(0)).cast("bigint").alias("events_total"),
    )


def weekly_register_by_staff(register: DataFrame) -> DataFrame:
    """Per week, programme and teacher (NULL teachers together), Monday to Friday, narrow rule."""
    r = register.filter(is_school_day("report_date")).withColumn("week_start", week_monday("report_date"))
    g = r.groupBy("week_start", "programme_code", "staff_email").agg(
        F.min("staff_name").alias("staff_name"),
        F.count(F.lit(1)).alias("lessons_total_week"),
        F.count_if(narrow_rule()).alias("lessons_unmarked_week"),
    )
    return g.withColumn("percent_unmarked", percent("lessons_unmarked_week", "lessons_total_week")).select(
        "week_start", "programme_code", "staff_email", "staff_name", "lessons_total_week", "lessons_unmarked_week",
        "percent_unmarked",
    )


def incomplete_lessons(register: DataFrame) -> DataFrame:
    """Lessons whose register is incomplete under the full rule, any weekday."""
    return register.filter(full_rule())


def teacher_week_detail(register: DataFrame) -> DataFrame:
    r = incomplete_lessons(register).filter(is_school_day("report_date") & F.col("staff_email").isNotNull())
    wk = week_monday("report_date")
    return r.select(
        wk.alias("week_start"), F.date_add(wk, 4).alias("week_end"), "staff_email", "lesson_id", "report_date",
        "programme_name", "group_name", "lesson_start", "lesson_finish",
    )


def teacher_week_summary(register: DataFrame) -> DataFrame:
    r = register.filter(is_school_day("report_date") & F.col("staff_email").isNotNull())
    g = r.groupBy(week_monday("report_date").alias("week_start"), "staff_email").agg(
        F.count(F.lit(1)).alias("lessons_total_week"), F.count_if(full_rule()).alias("lessons_bad_week")
    )
    return g.withColumn("lessons_registered_week", F.col("lessons_total_week") - F.col("lessons_bad_week"))


# ---------------------------------------------------------------- assessment

def assessment_lessons(marks: DataFrame, groups: DataFrame, students: DataFrame, memberships: DataFrame,
                       assignments: DataFrame, lessons: DataFrame, timetable: DataFrame, lesson_staff: DataFrame,
                       staff: DataFrame, programmes: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Per local entry day, group and lesson date: whether a mark lacks a weight, the modal programme and the teacher.

    The programme is the most frequent one among the group's members on the
    lesson date, with marks or without (NULL counts and wins outright but loses
    ties); the teacher is one
    assigned to the group on the lesson date, preferring one who taught the
    group's lesson that day, then the lowest staff id.
    """
    unit = ["report_date", "group_id", "lesson_date"]
    m = marks.filter(F.col("group_id").isNotNull() & F.col("created_at_src").isNotNull()).select(
        local_date("created_at_src", cfg.zone).alias("report_date"), "group_id", "lesson_date",
        F.col("weight_pct").isNull().alias("_unw"),
    )
    units = m.groupBy(*unit).agg(F.bool_or("_unw").alias("has_unweighted"))
    days = units.select("group_id", "lesson_date").distinct()
    members = valid_on(days, memberships.select("group_id", "student_id", "valid_from", "valid_to"), "group_id", "lesson_date")
    members = members.join(students.select("student_id", "programme_code"), "student_id")
    prog = modal_value(members, ["group_id", "lesson_date"], "programme_code", count_nulls=True)
    prog = prog.join(programmes, "programme_code", "left")
    cands = valid_on(days, assignments.select("group_id", "staff_id", "valid_from", "valid_to"), "group_id", "lesson_date")
    taught = (
        lessons.select("lesson_id", "schedule_id", "lesson_date")
        .join(timetable.select("schedule_id", "group_id"), "schedule_id")
        .join(lesson_staff.select("lesson_id", "staff_id"), "lesson_id")
        .select("group_id", "lesson_date", "staff_id").distinct().withColumn("_taught", F.lit(True))
    )
    cands = cands.select("group_id", "lesson_date", "staff_id").join(taught, ["group_id", "lesson_date", "staff_id"], "left")
    teacher = pick_best(cands, ["group_id", "lesson_date"],
                        [F.coalesce("_taught", F.lit(False)).desc(), F.col("staff_id")]).select(
        "group_id", "lesson_date", "staff_id")
    teacher = teacher.join(staff.select("staff_id", "staff_name", F.col("email").alias("staff_email")), "staff_id", "left")
    out = (
        units.join(groups.select("group_id", "group_name"), "group_id")
        .join(prog, ["group_id", "lesson_date"], "left")
        .join(teacher, ["group_id", "lesson_date"], "left")
    )
    return out.select(
        "report_date", "group_id", "lesson_date", "group_name",
        F.coalesce("programme_code", F.lit(UNKNOWN_PROGRAMME[0])).alias("programme_code"),
        F.coalesce("programme_name", F.lit(UNKNOWN_PROGRAMME[1])).alias("programme_name"),
        "has_unweighted", "staff_email", "staff_name", "staff_id",
    )


def latest_assessment(assessment: DataFrame) -> DataFrame:
    """Rows of the latest entry day per (group, lesson date); any date filter must come after this."""
    return latest_per_key(assessment, ["group_id", "lesson_date"], "report_date")


def unweighted_lessons(assessment: DataFrame) -> DataFrame:
    return latest_assessment(assessment).filter("has_unweighted")


def student_attendance_summary(events: DataFrame, lessons: DataFrame, timetable: DataFrame,
                               enrolments: DataFrame) -> DataFrame:
    """Per student, group and week: how often present, late, left early and absent, with the student's class.

    Late and left early (status 6) counts in both; events without a mark only in ``events``.
    """
    groups = lessons.join(timetable.select("schedule_id", "group_id"), "schedule_id").filter(
        F.col("group_id").isNotNull()).select("lesson_id", "group_id")
    status = F.col("status_code")
    weeks = events.join(groups, "lesson_id").groupBy("student_id", "group_id", week_monday("attendance_date").alias("week_start")).agg(
        F.count_if(status == 1).alias("present"), F.count_if(status.isin(2, 6)).alias("late"),
        F.count_if(status.isin(3, 6)).alias("left_early"), F.count_if(status == 7).alias("absent"),
        F.count(F.lit(1)).alias("events"),
    )
    classes = enrolments.groupBy("student_id").agg(F.min("class_code").alias("class_code"))
    return weeks.join(classes, "student_id", "left").select(
        "student_id", "group_id", "week_start", "class_code", "present", "late", "left_early", "absent", "events")
