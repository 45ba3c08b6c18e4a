"""Jobs that land the feeds into raw tables.

Each job reads the feed tables under ``root``, lands them, writes the raw
table (facts partitioned by month) to a fresh folder under the session's
shared folder and returns the table read back, which also cuts the lineage
for whatever runs next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.plans import loads, raw
from classledger.plans.model import School
from classledger.session import configure, new_run_dir
from classledger.sinks import read_back, write_monthly, write_table
from classledger.sources.envelopes import explode_items, item_json
from classledger.sources.sheets import missing_required


def _school(spark: SparkSession, root: str) -> School:
    configure(spark)
    return School.from_root(spark, root, stage_dir=new_run_dir(spark, "stage"))


def _land(spark: SparkSession, df: DataFrame, table: str, date_col: str | None) -> DataFrame:
    path = f"{new_run_dir(spark, 'raw')}/{table}"
    if date_col:
        write_monthly(df, path, date_col)
    else:
        write_table(df, path)
    return read_back(spark, path)


ATTENDANCE_OUT = ("id", "attendance_date", "student_id", "lesson_id", "student", "grade", "status", "period_name",
                  "subject_name", "src_day")


def ingest_attendance(spark: SparkSession, root: str) -> DataFrame:
    """All attendance loads landed in load order: one row per (id, date), with the lineage of the load that last changed it."""
    s = _school(spark, root)
    run = new_run_dir(spark, "raw")
    write_monthly(raw.attendance_content(s.feeds.attendance), f"{run}/attendance", "attendance_date",
                  complete=raw.attendance_with_lineage)
    audit = loads.load_audit(s.feeds.attendance, s.feeds.marks, s.feeds.timetable).filter(F.col("endpoint") == "attendance")
    write_table(audit, f"{run}/load_audit", mode="append")
    return read_back(spark, f"{run}/attendance").select(*ATTENDANCE_OUT)


TIMETABLE_OUT = ("lesson_id", "lesson_date") + raw.TIMETABLE_FIELDS


def ingest_timetable(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return _land(spark, s.raw_timetable, "schedule_lessons", "lesson_date").select(*TIMETABLE_OUT)


MARKS_OUT = ("id", "mark_date") + raw.MARK_FIELDS + ("src_day",)


def ingest_marks_current(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return _land(spark, s.raw_marks_current, "marks_current", "mark_date").select(*MARKS_OUT)


FINAL_OUT = ("id", "created_date") + raw.FINAL_MARK_FIELDS


def ingest_marks_final(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return _land(spark, s.raw_marks_final, "marks_final", "created_date").select(*FINAL_OUT)


def ingest_subjects(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return _land(spark, s.raw_subjects, "subjects", None).select(
        "id", *raw.SUBJECT_FIELDS, "first_seen_src_day", "last_seen_src_day")


def ingest_work_forms(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return _land(spark, s.raw_work_forms, "work_forms", None).select(
        "id_form", *raw.WORK_FORM_FIELDS, "first_seen_src_day", "last_seen_src_day")


def api_items(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON response exploded to one row per returned item with its array position."""
    s = _school(spark, root)
    return explode_items(s.feeds.payloads).select(
        "endpoint", "fetch_day", "fetched_at", "department", F.col("pos").cast("int").alias("pos"),
        item_json("item").alias("item"))


def sheet_header_map(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).sheet_header_map


def _require_headers(s: School, workbook: str) -> None:
    bad = missing_required(s.sheet_header_map, workbook)
    if bad:
        raise ValueError(f"{workbook} files lack required columns: {', '.join(bad)}")


def ingest_students(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    _require_headers(s, "students")
    return _land(spark, s.raw_students, "students_ref", None).select(*raw.STUDENT_COLS)


def ingest_staff(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    _require_headers(s, "staff")
    return _land(spark, s.raw_staff, "staff_ref", None).select("staff_email", "staff_id", "staff_name", "gender")


def ingest_staff_positions(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return _land(spark, s.raw_staff_positions, "staff_positions", None).select(
        "staff_email", "department_key", "position_key", "department", "position")


def ingest_parents(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    _require_headers(s, "parents")
    return _land(spark, s.raw_parents, "parents_ref", None).select("parent_email", "parent_id", "parent_name")


def ingest_parent_links(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return _land(spark, s.raw_parent_links, "student_parent_links", None).select(
        "parent_email", "student_name", "grade", "student_id", "parent_id")


def ingest_classes(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    _require_headers(s, "classes")
    return _land(spark, s.raw_classes, "classes_ref", None).select(
        "title", "cohort", "homeroom_short", "students_count", "homeroom_email", "homeroom_staff_id",
        "match_status", "match_method")


def sheet_quarantine(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return raw.sheet_quarantine(s.feeds.sheets, s.sheet_header_map)
