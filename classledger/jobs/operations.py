"""Operational jobs: load audit, coverage gaps, nightly refresh, streaming ingest and the end-to-end run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.jobs import reports as report_jobs
from classledger.operators.quality import check_unique as _unique
from classledger.ledger import OUTBOX, RUNS, add_messages, produce_documents
from classledger.plans import history, incremental, loads, raw, rosters, structure, students
from classledger.plans import register as reg
from classledger.plans import reports as rep
from classledger.plans.core import LESSON_COLS
from classledger.plans.model import School
from classledger.plans.refresh import CORE_TABLES as REFRESHED
from classledger.plans.refresh import Refresh, check, ingest
from classledger.session import configure, new_run_dir
from classledger.store import Store
from classledger.sinks import read_back, write_monthly, write_table
from classledger.streaming.alerts import alerts_so_far, start_alert_stream
from classledger.streaming.attendance import attendance_state, start_attendance_stream
from classledger.sources.tables import Feeds, literal_table


def _school(spark: SparkSession, root: str) -> School:
    configure(spark)
    return School.from_root(spark, root, stage_dir=new_run_dir(spark, "stage"))


def _audit(s: School, with_final: bool = False) -> DataFrame:
    return loads.load_audit(s.feeds.attendance, s.feeds.marks, s.feeds.timetable,
                            s.feeds.payloads if with_final else None, s.cfg)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of every load, appended to the audit table of the run and read back."""
    s = _school(spark, root)
    path = f"{new_run_dir(spark, 'audit')}/load_audit"
    write_table(_audit(s), path, mode="append")
    return read_back(spark, path).select(*loads.AUDIT_COLS)


def missing_days(spark: SparkSession, root: str, as_of="2026-03-02") -> DataFrame:
    s = _school(spark, root)
    return loads.missing_days(_audit(s), dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)


def changed_windows(spark: SparkSession, root: str, since="2026-02-20", as_of="2026-02-25") -> DataFrame:
    s = _school(spark, root)
    as_date = (lambda d: dt.date.fromisoformat(d) if isinstance(d, str) else d)
    return loads.changed_windows(_audit(s, with_final=True), as_date(since), as_date(as_of))


def _last_load_day(feed: DataFrame) -> dt.date:
    return feed.agg(F.max("fetch_day")).first()[0]


def refresh_lookback(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Apply one nightly load to the raw tables left by all earlier loads, so late edits arrive.

    The stored attendance, timetable and current-mark tables are first built
    from the loads before ``as_of`` (as the previous night left them). The load
    of ``as_of`` is then merged in: attendance and timetable by content hash,
    marks by deleting and reloading the dates the load covers. Only the months
    the load touches are read and rewritten. Returns the new attendance state.
    """
    s = _school(spark, root)
    feeds = s.feeds
    as_of = _last_load_day(feeds.attendance) if as_of is None else loads._as_date(as_of)
    run = new_run_dir(spark, "refresh")
    day = F.col("fetch_day")
    write_monthly(raw.attendance_content(feeds.attendance.filter(day < F.lit(as_of))), f"{run}/attendance", "attendance_date",
                  complete=raw.attendance_with_lineage)
    write_monthly(raw.timetable_content(feeds.timetable.filter(day < F.lit(as_of))), f"{run}/timetable", "lesson_date",
                  complete=raw.timetable_with_lineage)
    write_monthly(raw.marks_content(feeds.marks.filter(day < F.lit(as_of)), s.cfg), f"{run}/marks_current", "mark_date",
                  complete=raw.marks_with_lineage)
    incremental.apply_attendance_load(spark, f"{run}/attendance", feeds.attendance.filter(day == F.lit(as_of)),
                                      f"{run}/scratch/attendance")
    incremental.apply_timetable_load(spark, f"{run}/timetable", feeds.timetable.filter(day == F.lit(as_of)),
                                     f"{run}/scratch/timetable")
    incremental.apply_marks_load(spark, f"{run}/marks_current", feeds.marks.filter(day == F.lit(as_of)),
                                 f"{run}/scratch/marks_current", s.cfg)
    return read_back(spark, f"{run}/attendance").select("id", "attendance_date", "status", "src_day")


def stream_attendance(spark: SparkSession, landing: str, schema=None, max_files_per_trigger: int | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Raw attendance landed by a checkpointed stream over a landing folder of feed files.

    The stream takes the folder's files in the order they arrived, one or more
    fetch days per micro-batch, and merges each batch into the months it touches.
    The result equals the batch landing of the same files whatever the batch sizes.
    Running again with the same ``work_dir`` goes on where the last run stopped.
    """
    configure(spark)
    run = work_dir or new_run_dir(spark, "stream")
    if schema is None:
        schema = spark.read.parquet(landing).schema
    q = start_attendance_stream(spark, landing, schema, f"{run}/raw", f"{run}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return attendance_state(Store(spark, f"{run}/raw")).select(*ATTENDANCE_COLS)


def absence_alerts(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """Alerts to parents from a stream over a landing folder of attendance files: one per student and day of absence.

    ``root`` holds the school's rosters, which give the addresses. Running again with
    the same ``work_dir`` goes on where the last run stopped and repeats no alert.
    """
    s = _school(spark, root)
    contacts = s.stage("parent_contacts", students.parent_contacts(s.student_parents, s.parents))
    run = work_dir or new_run_dir(spark, "alerts")
    q = start_alert_stream(spark, landing, spark.read.parquet(landing).schema, f"{run}/alerts", f"{run}/checkpoint", contacts,
                           max_files_per_trigger)
    q.awaitTermination()
    return alerts_so_far(Store(spark, f"{run}/alerts"), contacts)


ATTENDANCE_COLS = ("id", "attendance_date", "student_id", "lesson_id", "student", "grade", "status", "period_name",
                   "subject_name", "src_day")

CORE_TABLES = {
    "ref_department": ("departments", ["department_name"]),
    "ref_subject": ("subjects", ["subject_id"]),
    "ref_work_form": ("work_forms", ["form_id"]),
    "student": ("students", ["student_id"]),
    "staff": ("staff", ["email"]),
    "staff_department": ("staff_departments", ["staff_id", "department_id"]),
    "parent": ("parents", ["email"]),
    "student_parent": ("student_parents", ["student_id", "parent_id"]),
    "class": ("classes", ["class_code"]),
    "class_teacher": ("class_teachers", ["class_code", "valid_from"]),
    "student_class_enrolment": ("enrolments", ["student_id", "class_code", "valid_from"]),
    "teaching_group": ("teaching_groups", ["group_id"]),
    "timetable_schedule": ("timetable", ["schedule_id"]),
    "lesson": ("lessons", ["lesson_id"]),
    "lesson_staff": ("lesson_staff", ["lesson_id", "staff_id"]),
    "attendance_event": ("attendance_events", ["attendance_id"]),
    "mark_current": ("current_marks", ["mark_id"]),
    "mark_final": ("final_marks", ["final_mark_id"]),
    "group_staff_assignment": ("staff_assignments", ["group_id", "staff_id", "valid_from"]),
    "group_student_membership": ("student_memberships", ["group_id", "student_id", "valid_from"]),
    "programme_role": ("roles", ["role", "programme_code", "staff_id"]),
}


def _write_checked(spark: SparkSession, df: DataFrame, keys, path: str, name: str, summary: list) -> DataFrame:
    """Check the key before writing; offending keys are written beside the table and counted."""
    bad = _unique(df, keys, name=name)
    write_table(bad, f"{path}/_violations/{name}")
    write_table(df, f"{path}/{name}")
    n_bad = read_back(spark, f"{path}/_violations/{name}").count()
    out = read_back(spark, f"{path}/{name}")
    summary.append((name, out.count(), n_bad))
    return out


def _summary(spark: SparkSession, rows: list, step: str) -> DataFrame:
    return literal_table(spark, [(step, n, c, v) for n, c, v in rows],
                                 "step string, table_name string, row_count bigint, violations bigint")


def build_first_core(spark: SparkSession, s: School, path: str) -> list:
    """Write every core table for an empty core, with lessons and current marks of the last load's windows only.

    Lesson staff and attendance follow the lessons that were kept, so no row
    points at a missing lesson.
    """
    last = _last_load_day(s.feeds.attendance)
    d_from = last - dt.timedelta(days=s.cfg.deep_lookback_days)
    tt_from = d_from - dt.timedelta(days=d_from.weekday())
    summary: list = []
    lessons = None
    for name, (attr, keys) in CORE_TABLES.items():
        df = getattr(s, attr)
        if name == "lesson":
            df = df.filter(F.col("lesson_date") >= F.lit(tt_from))
        elif name in ("lesson_staff", "attendance_event"):
            df = df.join(lessons.select("lesson_id"), "lesson_id", "left_semi").select(*df.columns)
        elif name == "mark_current":
            df = df.filter(F.col("lesson_date").between(F.lit(d_from), F.lit(last)))
        written = _write_checked(spark, df, keys, path, name, summary)
        if name == "lesson":
            lessons = written
    return summary


def first_load(spark: SparkSession, root: str) -> DataFrame:
    """Initial build into an empty core: every dimension, lessons from the Monday of the first window, their attendance.

    The windows are the 90 days before the last load; the timetable window is
    widened back to its Monday.
    """
    s = _school(spark, root)
    run = new_run_dir(spark, "first-load")
    return _summary(spark, build_first_core(spark, s, f"{run}/core"), "first_load")


def refresh_warehouse(store: Store, feeds: Feeds, as_of, cfg: SchoolConfig = DEFAULT, snapshot_day="2026-03-02") -> list:
    """Merge the loads up to ``as_of`` that the store lacks and bring the core tables up to date.

    The new core becomes current as a whole, and only if no table breaks a key or
    lacks a row it refers to. Returns name, row count and violations of each
    changed table.
    """
    ingest(store, feeds, as_of, cfg)
    run = Refresh(store, feeds, new_run_dir(store.spark, "touched"), cfg, snapshot_day)
    written = run.run()
    found = check(run)
    if not any(bad for _, _, bad in found):
        store.commit("core", written.values())
    return found


def refresh_core(spark: SparkSession, root: str, since=None, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Refresh the stored core from the loads after ``since``: only rows that a load touched are worked out again.

    ``warehouse`` is the folder of the stored tables. An empty one is first built
    from the loads up to ``since``, a week before ``as_of`` unless given. One row
    per table that was written, with the rows in its new files.
    """
    configure(spark)
    store, feeds = Store(spark, warehouse or new_run_dir(spark, "warehouse")), Feeds(spark, root)
    as_of = _last_load_day(feeds.attendance) if as_of is None else loads._as_date(as_of)
    if not store.last("core"):
        refresh_warehouse(store, feeds, as_of - dt.timedelta(days=7) if since is None else loads._as_date(since))
    return _summary(spark, refresh_warehouse(store, feeds, as_of), "refresh_core")


def report_night(store: Store, feeds: Feeds, as_of: dt.date, cfg: SchoolConfig = DEFAULT, sender: str = "reports@school.example") -> dict[str, int]:
    """Produce the coordinator and teacher reports due on ``as_of`` from the stored core; returns what is new.

    Daily reports cover the day before, weekly ones the last week whose Friday has
    come. What an earlier run produced is not produced again.
    """
    s = School(feeds, cfg, stage_dir=new_run_dir(store.spark, "reports"))
    for table, (attr, _, _) in REFRESHED.items():
        setattr(s, attr, store.read(table).drop("part"))
    s.lessons = s.lessons_full.select(*LESSON_COLS)
    monday = as_of - dt.timedelta(days=as_of.weekday() + (7 if as_of.weekday() < 4 else 0))
    register = s.stage("register", reg.lesson_register(
        s.lessons, s.timetable, s.teaching_groups, s.student_memberships, s.students, s.attendance_events,
        s.lesson_staff, s.staff, s.programmes, monday, as_of))
    s.lesson_register = register
    docs, rows = report_jobs.documents(s, as_of, monday)
    docs, rows = s.stage("due_docs", docs), s.stage("due_rows", rows)
    digest = rep.teacher_daily_digest(register, reg.incomplete_lessons(register), s.unweighted, as_of, cfg)
    mail = rep.teacher_daily_mail(digest, s.staff, s.active_roles)
    messages = rep.report_outbox(rep.render_reports(docs, rows, s.recipients), s.recipients, sender)
    return {RUNS: produce_documents(store, f"{store.folder}/documents", docs, rows, cfg),
            OUTBOX: add_messages(store, messages.unionByName(rep.teacher_mail_outbox(mail, sender)))}


def nightly_run(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Merge the loads up to ``as_of``, refresh the core, then produce the night's reports.

    ``warehouse`` is the folder of the stored tables, kept from night to night. If a
    core table breaks a constraint, the core stays as it was and no report is made.
    One row per table written, with the rows in its new files or the new reports.
    """
    configure(spark)
    store, feeds = Store(spark, warehouse or new_run_dir(spark, "warehouse")), Feeds(spark, root)
    as_of = _last_load_day(feeds.attendance) if as_of is None else loads._as_date(as_of)
    steps = [("core", *found) for found in refresh_warehouse(store, feeds, as_of)]
    if not any(bad for *_, bad in steps):
        steps += [("reports", table, n, 0) for table, n in report_night(store, feeds, as_of).items()]
    return literal_table(spark, steps, "step string, table_name string, row_count bigint, violations bigint")


def mark_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change log of the current marks over all loads."""
    s = _school(spark, root)
    return history.mark_changes(s.stage("mark_history", history.mark_history(
        s.feeds.marks, s.students, s.teaching_groups, s.work_forms, s.cfg)))


def load_people(spark: SparkSession, sheets: DataFrame, snapshot_day, folder: str,
                stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Load one workbook snapshot over the stored people and store the result in a new folder for the next run."""
    out = {}
    for kind, df in rosters.read_people(sheets, snapshot_day, stored).items():
        write_table(df, f"{folder}/{kind}", mode="errorifexists")
        out[kind] = read_back(spark, f"{folder}/{kind}")
    return out


def roster_refresh(spark: SparkSession, root: str, first_day="2026-03-02", later_day="2026-04-01") -> DataFrame:
    """Load the later workbook snapshot over the first: everyone core then holds, and what changed."""
    s = _school(spark, root)
    run = new_run_dir(spark, "people")
    later = s.feeds.table("later_sheet_rows")
    before = load_people(spark, s.feeds.sheets, first_day, f"{run}/first")
    after = load_people(spark, later, later_day, f"{run}/later", before)
    return rosters.people_changes(before, after, rosters.snapshot_keys(later, later_day))


def load_structure(store: Store, sheets: DataFrame, payloads: DataFrame, snapshot_day) -> dict[str, DataFrame]:
    """Load one workbook snapshot over the stored departments, classes, homeroom teachers and enrolments.

    The result is stored for the next run. Loading a snapshot again changes nothing.
    """
    stored = {t: store.read(t).drop("part") for t in store.tables()}
    now = structure.read_structure(sheets, payloads, snapshot_day, stored)
    store.commit(f"workbook {snapshot_day}", [store.write(table, df) for table, df in now.items()])
    return {t: store.read(t).drop("part") for t in now}


def structure_refresh(spark: SparkSession, root: str, first_day="2026-03-02", later_day="2026-04-01") -> DataFrame:
    """Load the later workbook snapshot over the first: the departments and classes core then holds, and what changed."""
    feeds = _school(spark, root).feeds
    store, later = Store(spark, new_run_dir(spark, "structure")), feeds.table("later_sheet_rows")
    before = load_structure(store, feeds.sheets, feeds.payloads, first_day)
    after = load_structure(store, later, feeds.payloads, later_day)
    return structure.structure_changes(before, after, structure.read_structure(later, feeds.payloads, later_day))
