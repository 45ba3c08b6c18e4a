"""The warehouse as a set of layer tables built on demand.

:class:`School` wires the raw, core, interval and report builders together
over a set of feeds. Each layer table is built the first time something needs
it. With a stage folder (the default for jobs) every table that grows with the
facts, and every dimension many layers read, is written there as Parquet and
read back, as the nightly warehouse keeps its raw and core tables: later plans
start from a scan with column pruning and filter pushdown, the lineage is cut
(a lost executor re-reads files instead of recomputing the chain of loaders),
and no plan grows into the whole warehouse. Without a stage folder the layers
stay lazy, which suits small tests and ``explain``.
"""
from __future__ import annotations

from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from classledger.config import DEFAULT, SchoolConfig
from classledger.plans import core, groups, raw
from classledger.sources.sheets import header_map
from classledger.sinks import read_back, write_table
from classledger.sources.tables import Feeds


def layer(fn):
    """A cached layer table that grows with the facts, written to the stage folder when the school has one."""

    @wraps(fn)
    def build(self):
        return self.stage(fn.__name__, fn(self))

    return cached_property(build)


def dimension(fn):
    """A cached roster or snapshot table kept as a plan.

    These stay the size of a school's rosters and code lists however large the
    fact tables grow, and each is read by one or two layers, so writing it would
    cost a job while saving little. Dimensions that many layers read (subjects,
    students, staff, teaching groups) are staged like the facts, so their
    sheet parsing runs once per run instead of once per reader.
    """
    return cached_property(fn)


class School:
    """All layers of the warehouse over one set of feeds."""

    def __init__(self, feeds: Feeds, cfg: SchoolConfig = DEFAULT, snapshot_day="2026-03-02",
                 stage_dir: str | None = None, stored: dict[str, DataFrame] | None = None):
        """``stored`` holds the departments, staff, parents and classes of an earlier run, whose ids stay as they are."""
        self.feeds = feeds
        self.stored = stored or {}
        self.cfg = cfg
        self.snapshot_day = snapshot_day
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, cfg: SchoolConfig = DEFAULT,
                  stage_dir: str | None = None) -> "School":
        return cls(Feeds(spark, root), cfg, stage_dir=stage_dir)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write one layer table to the stage folder and read it back; lazy when there is no folder."""
        if self.stage_dir is None:
            return df
        path = f"{self.stage_dir}/{name}"
        write_table(df.drop("month"), path)
        return read_back(self.spark, path)

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    # raw ------------------------------------------------------------------
    @layer
    def sheet_header_map(self) -> DataFrame:
        return header_map(self.feeds.sheets)

    @layer
    def attendance_content(self) -> DataFrame:
        return raw.attendance_content(self.feeds.attendance)

    @cached_property
    def raw_attendance(self) -> DataFrame:
        """Lineage is worked out from the stored content, and only where it is read."""
        return raw.attendance_with_lineage(self.attendance_content)

    @layer
    def timetable_content(self) -> DataFrame:
        return raw.timetable_content(self.feeds.timetable)

    @cached_property
    def raw_timetable(self) -> DataFrame:
        return raw.timetable_with_lineage(self.timetable_content)

    @layer
    def marks_content(self) -> DataFrame:
        return raw.marks_content(self.feeds.marks, self.cfg)

    @cached_property
    def raw_marks_current(self) -> DataFrame:
        return raw.marks_with_lineage(self.marks_content)

    @layer
    def raw_marks_final(self) -> DataFrame:
        return raw.land_marks_final(self.feeds.payloads, self.cfg)

    @dimension
    def raw_subjects(self) -> DataFrame:
        return raw.land_subjects(self.feeds.payloads)

    @dimension
    def raw_work_forms(self) -> DataFrame:
        return raw.land_work_forms(self.feeds.payloads, self.cfg)

    @dimension
    def raw_students(self) -> DataFrame:
        return raw.land_students(self.feeds.sheets, self.snapshot_day, self.sheet_header_map)

    @dimension
    def raw_staff(self) -> DataFrame:
        return raw.land_staff(self.feeds.sheets, self.snapshot_day, self.sheet_header_map)

    @dimension
    def raw_staff_positions(self) -> DataFrame:
        return raw.land_staff_positions(self.feeds.sheets, self.snapshot_day, self.sheet_header_map)

    @dimension
    def raw_parents(self) -> DataFrame:
        return raw.land_parents(self.feeds.sheets, self.snapshot_day, self.sheet_header_map)

    @dimension
    def raw_parent_links(self) -> DataFrame:
        return raw.land_parent_links(self.feeds.sheets, self.raw_students, self.snapshot_day, self.sheet_header_map)

    @dimension
    def raw_classes(self) -> DataFrame:
        return raw.land_classes(self.feeds.sheets, self.raw_staff, self.snapshot_day, self.sheet_header_map)

    # core -----------------------------------------------------------------
    @dimension
    def departments(self) -> DataFrame:
        return core.departments(self.raw_subjects, self.raw_staff_positions, self.stored.get("departments"))

    @layer
    def subjects(self) -> DataFrame:
        return core.subjects(self.raw_subjects, self.departments)

    @dimension
    def work_forms(self) -> DataFrame:
        return core.work_forms(self.raw_work_forms)

    @layer
    def students(self) -> DataFrame:
        return core.students(self.raw_students)

    @layer
    def staff(self) -> DataFrame:
        return core.staff(self.raw_staff, self.stored.get("staff"))

    @dimension
    def staff_departments(self) -> DataFrame:
        return core.staff_departments(self.raw_staff_positions, self.staff, self.departments)

    @dimension
    def parents(self) -> DataFrame:
        return core.parents(self.raw_parents, self.stored.get("parents"))

    @dimension
    def student_parents(self) -> DataFrame:
        return core.student_parents(self.raw_parent_links, self.parents, self.students)

    @dimension
    def classes(self) -> DataFrame:
        return core.classes(self.raw_classes, self.stored.get("classes"))

    @dimension
    def class_teachers(self) -> DataFrame:
        return core.class_teachers(self.raw_classes, self.staff, self.cfg)

    @dimension
    def enrolments(self) -> DataFrame:
        return core.enrolments(self.raw_students, self.students, self.classes, self.cfg)

    @layer
    def teaching_groups(self) -> DataFrame:
        return core.teaching_groups(self.raw_timetable, self.subjects)

    @layer
    def timetable(self) -> DataFrame:
        return core.timetable(self.raw_timetable, self.subjects)

    @layer
    def lessons_full(self) -> DataFrame:
        return core.lessons_with_staff_map(self.raw_timetable)

    @cached_property
    def lessons(self) -> DataFrame:
        return self.lessons_full.select(*core.LESSON_COLS)

    @layer
    def lesson_staff(self) -> DataFrame:
        return core.lesson_staff(self.lessons_full, self.staff)

    @cached_property
    def event_rows(self) -> DataFrame:
        """The attendance events as a plan, for a layer that reads few of their columns: the others are then never shuffled."""
        return core.attendance_events(self.raw_attendance, self.students, self.lessons, self.subjects, self.cfg)

    @layer
    def attendance_events(self) -> DataFrame:
        return self.event_rows

    @layer
    def current_marks(self) -> DataFrame:
        return core.current_marks(self.raw_marks_current, self.students, self.teaching_groups, self.work_forms, self.cfg)

    @layer
    def final_marks(self) -> DataFrame:
        return core.final_marks(self.raw_marks_final, self.students, self.subjects, self.teaching_groups, self.cfg)

    @dimension
    def roles(self) -> DataFrame:
        return core.assign_roles(self.feeds.roles, self.staff, self.cfg.programmes)

    # intervals ------------------------------------------------------------
    @layer
    def staff_assignments(self) -> DataFrame:
        return groups.staff_assignments(self.lessons, self.lesson_staff, self.timetable, self.cfg)

    @layer
    def student_memberships(self) -> DataFrame:
        return groups.student_memberships(self.raw_attendance, self.lessons, self.timetable, self.students, self.cfg)

    @cached_property
    def programmes(self) -> DataFrame:
        return core.programme_table(self.spark, self.cfg.programmes)

    @cached_property
    def periods(self) -> DataFrame:
        return core.period_table(self.spark, self.cfg)

    # reports ----------------------------------------------------------------
    @layer
    def lesson_register(self) -> DataFrame:
        from classledger.plans import register as reg

        events = self.attendance_events if "attendance_events" in vars(self) else self.event_rows
        return reg.lesson_register(
            self.lessons, self.timetable, self.teaching_groups, self.student_memberships, self.students,
            events, self.lesson_staff, self.staff, self.programmes,
        )

    @layer
    def assessment_lessons(self) -> DataFrame:
        from classledger.plans import register as reg

        return reg.assessment_lessons(
            self.current_marks, self.teaching_groups, self.students, self.student_memberships, self.staff_assignments,
            self.lessons, self.timetable, self.lesson_staff, self.staff, self.programmes, self.cfg,
        )

    @layer
    def active_roles(self) -> DataFrame:
        from classledger.plans import reports as rep

        return rep.active_roles(self.roles, self.staff, self.programmes)

    @layer
    def recipients(self) -> DataFrame:
        from classledger.plans import reports as rep

        return rep.programme_recipients(self.active_roles)

    @layer
    def weekly_by_staff(self) -> DataFrame:
        from classledger.plans import register as reg

        return reg.weekly_register_by_staff(self.lesson_register)

    @layer
    def week_detail(self) -> DataFrame:
        from classledger.plans import register as reg

        return reg.teacher_week_detail(self.lesson_register)

    @layer
    def week_summary(self) -> DataFrame:
        from classledger.plans import register as reg

        return reg.teacher_week_summary(self.lesson_register)

    @layer
    def unweighted(self) -> DataFrame:
        from classledger.plans import register as reg

        return reg.unweighted_lessons(self.assessment_lessons)

    @cached_property
    def _documents(self) -> tuple[DataFrame, DataFrame]:
        from classledger.plans import reports as rep

        return rep.report_documents(
            self.lesson_register, self.weekly_by_staff, self.assessment_lessons, self.week_detail,
            self.week_summary, self.unweighted, self.active_roles, self.recipients, self.staff, self.programmes,
            None, None, self.cfg,
        )

    @layer
    def report_docs(self) -> DataFrame:
        """One row per report document due: kind, date, owner and header values."""
        return self._documents[0]

    @layer
    def report_rows(self) -> DataFrame:
        """Detail rows of every document, numbered in report order."""
        return self._documents[1]

