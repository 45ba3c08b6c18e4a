"""Jobs that build the report datasets, documents, run records and outbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.ledger import OUTBOX, RUNS, add_messages, produce_documents
from classledger.plans import history, quarantine, raw, staffing, students
from classledger.plans import register as reg
from classledger.plans import reports as rep
from classledger.plans.model import School
from classledger.session import configure, new_run_dir
from classledger.sinks import read_back, write_table
from classledger.store import Store


def _school(spark: SparkSession, root: str) -> School:
    configure(spark)
    return School.from_root(spark, root, stage_dir=new_run_dir(spark, "stage"))


def lesson_register(spark: SparkSession, root: str, d_from=None, d_to=None) -> DataFrame:
    """One row per lesson: modal programme, teacher, expected students, attendance rows and unmarked count."""
    s = _school(spark, root)
    if d_from is None and d_to is None:
        return s.lesson_register
    return reg.lesson_register(
        s.lessons, s.timetable, s.teaching_groups, s.student_memberships, s.students, s.attendance_events,
        s.lesson_staff, s.staff, s.programmes, d_from, d_to)


def weekly_register_by_staff(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).weekly_by_staff


def incomplete_lessons(spark: SparkSession, root: str) -> DataFrame:
    return reg.incomplete_lessons(_school(spark, root).lesson_register).select(
        "report_date", "programme_code", "lesson_id", "group_name", "lesson_start", "lesson_finish", "staff_email",
        "cnt_unmarked", "students_expected", "events_total")


def teacher_week_detail(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).week_detail


def teacher_week_summary(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).week_summary


def assessment_lessons(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).assessment_lessons.drop("staff_id")


def unweighted_lessons(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).unweighted.select(
        "report_date", "group_id", "lesson_date", "group_name", "programme_code", "staff_email")


def active_roles(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).active_roles


def programme_recipients(spark: SparkSession, root: str) -> DataFrame:
    return _school(spark, root).recipients


def coordinator_daily_attendance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    s = _school(spark, root)
    return rep.coordinator_daily_attendance(s.lesson_register, s.active_roles, as_of)


def coordinator_assessment(spark: SparkSession, root: str, windows=None) -> DataFrame:
    s = _school(spark, root)
    return rep.coordinator_assessment(s.assessment_lessons, s.active_roles, windows, s.cfg)


def coordinator_weekly_attendance(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return rep.coordinator_weekly_attendance(s.weekly_by_staff, s.active_roles)


def teacher_daily_digest(spark: SparkSession, root: str, as_of=None, redirect: bool = False) -> DataFrame:
    """Each teacher's incomplete and unweighted lessons by day; with ``redirect`` all are addressed to the director."""
    s = _school(spark, root)
    r = s.lesson_register
    digest = rep.teacher_daily_digest(r, reg.incomplete_lessons(r), s.unweighted, as_of, s.cfg)
    return digest.withColumn("staff_email", F.lit(rep.director_email(s.active_roles))) if redirect else digest


def teacher_weekly_digest(spark: SparkSession, root: str, week_start=None) -> DataFrame:
    s = _school(spark, root)
    return rep.teacher_weekly_digest(s.lesson_register, s.unweighted, s.week_detail, s.week_summary, week_start, s.cfg)


def documents(s: School, as_of=None, week_start=None):
    """Report documents and their detail rows; the default run (every report date in the data) is staged."""
    if as_of is None and week_start is None:
        return s.report_docs, s.report_rows
    r = s.lesson_register
    return rep.report_documents(
        r, reg.weekly_register_by_staff(r), s.assessment_lessons, reg.teacher_week_detail(r), reg.teacher_week_summary(r),
        reg.unweighted_lessons(s.assessment_lessons), s.active_roles, s.recipients, s.staff, s.programmes,
        as_of, week_start, s.cfg)


def report_pages(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    docs, rows = documents(s)
    return rep.report_pages(docs, rows, s.cfg).drop("owner_name")


def report_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """File the report documents that are not stored yet; returns the run table.

    ``warehouse`` is the folder of the stored tables, which also takes the
    documents. Without one, everything is produced into a new folder.
    """
    s = _school(spark, root)
    docs, rows = documents(s)
    store = Store(spark, warehouse or new_run_dir(spark, "reports"))
    produce_documents(store, f"{store.folder}/documents", docs, rows, s.cfg)
    return store.read(RUNS).select("report_key", "report_date", "owner", "programme_name", "page_count", "row_count")


def render_reports(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    docs, rows = documents(s)
    return rep.render_reports(docs, rows, s.recipients)


def report_outbox(spark: SparkSession, root: str, sender: str = "reports@school.example", redirect: str | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """Put the reports' messages into the outbox of ``warehouse`` (or a new one), each once; returns the outbox."""
    s = _school(spark, root)
    docs, rows = documents(s)
    store = Store(spark, warehouse or new_run_dir(spark, "reports"))
    add_messages(store, rep.report_outbox(rep.render_reports(docs, rows, s.recipients), s.recipients, sender, redirect))
    return store.read(OUTBOX).drop("part")


def calendar_buckets(spark: SparkSession, root: str) -> DataFrame:
    s = _school(spark, root)
    return rep.calendar_buckets(s.feeds.timetable, "lesson_date", s.cfg)


def student_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly attendance of each student and group, for homeroom follow-up of absences."""
    s = _school(spark, root)
    return reg.student_attendance_summary(s.attendance_events, s.lessons, s.timetable, s.enrolments)


def grade_book(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean of each student's current marks beside the final mark, per group and period."""
    s = _school(spark, root)
    return students.grade_book(s.current_marks, s.final_marks)


def homeroom_absences(spark: SparkSession, root: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Weekly absences per class and student with the people to contact."""
    s = _school(spark, root)
    return students.homeroom_absences(s.attendance_events, s.students, s.enrolments, s.class_teachers, s.staff,
                                      s.student_parents, s.parents, overrides)


def parent_digest(spark: SparkSession, root: str) -> DataFrame:
    """Weekly message to each parent about all of their children."""
    s = _school(spark, root)
    return students.parent_digest(s.attendance_events, s.current_marks, s.students, s.student_parents, s.parents, s.cfg)


def register_completion(spark: SparkSession, root: str) -> DataFrame:
    """When each lesson's attendance register was filled in for good."""
    s = _school(spark, root)
    events = history.attendance_history(s.feeds.attendance, s.students, s.lessons)
    return history.register_completion(events, s.lessons, s.lesson_staff, s.staff)


def school_days(d_from: dt.date, d_to: dt.date) -> list[dt.date]:
    """Every Monday to Friday between two dates, both included."""
    days = (d_from + dt.timedelta(days=i) for i in range((d_to - d_from).days + 1))
    return [d for d in days if d.weekday() < 5]


def pending_reports(spark: SparkSession, root: str, report_dates=None) -> DataFrame:
    """Report documents due but not stored, written as the work list of the next run."""
    s = _school(spark, root)
    if report_dates is None:
        report_dates = school_days(s.cfg.year_start, dt.date(2026, 2, 27))
    path = f"{new_run_dir(spark, 'reports')}/pending_report"
    write_table(rep.pending_reports(report_dates, s.active_roles, s.unweighted, s.week_detail,
                                    s.feeds.table("stored_runs"), s.cfg), path)
    return read_back(spark, path)


def teacher_daily_mail(spark: SparkSession, root: str, report_day=dt.date(2026, 2, 27), redirect: bool = False,
                       sender: str = "reports@school.example") -> DataFrame:
    """The daily teacher report as ready messages, added to the outbox of the run; nothing is sent."""
    s = _school(spark, root)
    day = dt.date.fromisoformat(report_day) if isinstance(report_day, str) else report_day
    r = s.lesson_register
    digest = rep.teacher_daily_digest(r, reg.incomplete_lessons(r), s.unweighted, day + dt.timedelta(days=1), s.cfg)
    mail = s.stage("teacher_daily_mail", rep.teacher_daily_mail(digest, s.staff, s.active_roles, redirect))
    write_table(rep.teacher_mail_outbox(mail, sender), f"{new_run_dir(spark, 'reports')}/email_queue", mode="append")
    return mail


def school_overview(spark: SparkSession, root: str) -> DataFrame:
    """Weekly absence rates of the school, its programmes, cohorts and classes, for the director."""
    s = _school(spark, root)
    return students.school_overview(s.attendance_events, s.students, s.enrolments)


def report_cards(spark: SparkSession, root: str) -> DataFrame:
    """End-of-period report card of every student with final marks."""
    s = _school(spark, root)
    return students.report_cards(s.final_marks, s.subjects, s.attendance_events, s.students, s.enrolments, s.class_teachers, s.staff)


def timetable_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change log of the published timetable, load by load."""
    return history.timetable_changes(_school(spark, root).feeds.timetable)


def timetable_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Lessons that book a teacher, student or room twice at the same time."""
    s = _school(spark, root)
    return staffing.timetable_clashes(s.stage("bookings", staffing.lesson_bookings(
        s.lessons, s.lesson_staff, s.staff, s.timetable, s.student_memberships, s.raw_timetable)))


def cover_statement(spark: SparkSession, root: str) -> DataFrame:
    """Lessons each teacher took for colleagues or had taken by them, by month."""
    s = _school(spark, root)
    return staffing.cover_statement(s.lessons, s.lesson_staff, s.staff)


def fact_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Attendance and marks that never reach the core tables, with the reason."""
    s = _school(spark, root)
    return quarantine.fact_quarantine(s.raw_attendance, s.raw_marks_current, s.raw_marks_final, s.feeds.attendance,
                                      raw.final_mark_items(s.feeds.payloads, s.cfg), s.students, s.lessons)
