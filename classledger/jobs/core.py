"""Jobs that build the core tables and run the data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.operators.quality import check_no_overlap as _no_overlap
from classledger.operators.quality import check_references as _refs
from classledger.operators.quality import check_rows as _rows
from classledger.operators.quality import check_unique as _unique
from classledger.plans.model import School
from classledger.session import configure, new_run_dir


def _school(spark: SparkSession, root: str) -> School:
    configure(spark)
    return School.from_root(spark, root, stage_dir=new_run_dir(spark, "stage"))


def core_departments(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).departments


def core_subjects(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).subjects


def core_work_forms(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).work_forms


def core_students(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).students


def core_staff(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).staff


def core_staff_departments(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).staff_departments


def core_parents(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).parents


def core_student_parents(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).student_parents


def core_classes(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).classes


def core_class_teachers(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).class_teachers


def core_enrolments(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).enrolments


def core_teaching_groups(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).teaching_groups


def core_timetable(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).timetable


def core_lessons(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).lessons


def core_lesson_staff(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).lesson_staff


def core_attendance_events(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).attendance_events


def core_current_marks(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).current_marks


def core_final_marks(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).final_marks


def staff_assignments(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).staff_assignments


def student_memberships(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).student_memberships


def assign_roles(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).roles


# ---------------------------------------------------------------- checks

def unique_violations(s: School) -> DataFrame:
    open_director = (F.col("role") == "director") & F.col("valid_to").isNull()
    return (
        _unique(s.attendance_events, ["student_id", "lesson_id"], name="attendance_student_lesson")
        .unionByName(_unique(s.students, ["email"], name="student_email"))
        .unionByName(_unique(s.staff, ["external_staff_id"], name="staff_external_id"))
        .unionByName(_unique(s.final_marks, ["student_id", "group_id", "period_id"], name="final_mark_student_group_period"))
        .unionByName(_unique(s.roles.withColumn("_open_director", F.lit("open")), ["_open_director"],
                             where=open_director, name="open_director"))
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return unique_violations(_school(spark, root))


def reference_violations(s: School) -> DataFrame:
    return (
        _refs(s.current_marks, "form_id", s.work_forms, "form_id", "mark_form")
        .unionByName(_refs(s.lessons, "schedule_id", s.timetable, "schedule_id", "lesson_schedule"))
        .unionByName(_refs(s.timetable, "replaced_schedule_id", s.timetable, "schedule_id", "schedule_replaced"))
        .unionByName(_refs(s.timetable, "group_id", s.teaching_groups, "group_id", "schedule_group"))
        .unionByName(_refs(s.subjects, "department_id", s.departments, "department_id", "subject_department"))
    )


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return reference_violations(_school(spark, root))


def row_violations(s: School) -> DataFrame:
    from classledger.config import VALID_STATUS_CODES

    return (
        _rows(s.raw_attendance, "id", {"attendance_status": F.col("status").isin(*VALID_STATUS_CODES)})
        .unionByName(_rows(s.current_marks, "mark_id", {
            "mark_weight_range": F.col("weight_pct").between(0, 100),
            "mark_value_non_negative": F.col("value") >= 0,
        }))
        .unionByName(_rows(s.lessons, "lesson_id", {
            "lesson_day_number": F.col("day_number").between(1, 7),
            "lesson_finish_after_start": F.col("lesson_finish") > F.col("lesson_start"),
        }))
        .unionByName(_rows(s.timetable, "schedule_id", {
            "schedule_dates_ordered": F.col("schedule_finish") >= F.col("schedule_start"),
        }))
    ).distinct()


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    return row_violations(_school(spark, root))


def overlap_violations(s: School) -> DataFrame:
    return _no_overlap(s.class_teachers, ["class_code"], name="class_teacher").unionByName(
        _no_overlap(s.staff_assignments, ["group_id", "staff_id"], name="group_staff"))


def check_no_overlap(spark: SparkSession, root: str) -> DataFrame:
    return overlap_violations(_school(spark, root))
