"""Refreshing a stored warehouse from new loads.

New loads are merged into the months of the raw tables that they touch. The core
refresh then compares those months with what the last refresh saw, follows each
change to the lessons, students, groups and marks that depend on it, works only
their rows out again with the same builders as a full build, and rewrites only
the months in which they lie. Lookups of touched ids read the narrow id columns of
a table; everything else stays within the touched months.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.functions.text import clean_text
from classledger.operators.temporal import date_islands, merge_islands
from classledger.plans import core, groups, raw
from classledger.plans.model import School
from classledger.sinks import month_of, read_back, write_table
from classledger.sources.tables import Feeds
from classledger.store import Store, Written

# Core tables: the layer that builds each, its key, and the date its months go by.
CORE_TABLES = {
    "department": ("departments", ["department_name"], None),
    "subject": ("subjects", ["subject_id"], None),
    "work_form": ("work_forms", ["form_id"], None),
    "student": ("students", ["student_id"], None),
    "staff": ("staff", ["email"], None),
    "staff_department": ("staff_departments", ["staff_id", "department_id"], None),
    "parent": ("parents", ["email"], None),
    "student_parent": ("student_parents", ["student_id", "parent_id"], None),
    "class": ("classes", ["class_code"], None),
    "class_teacher": ("class_teachers", ["class_code", "valid_from"], None),
    "enrolment": ("enrolments", ["student_id", "class_code", "valid_from"], None),
    "role": ("roles", ["role", "programme_code", "staff_id"], None),
    "teaching_group": ("teaching_groups", ["group_id"], None),
    "timetable": ("timetable", ["schedule_id"], None),
    "lesson": ("lessons_full", ["lesson_id"], "lesson_date"),
    "lesson_staff": ("lesson_staff", ["lesson_id", "staff_id"], None),
    "attendance_event": ("attendance_events", ["attendance_id"], "attendance_date"),
    "mark_current": ("current_marks", ["mark_id"], "lesson_date"),
    "mark_final": ("final_marks", ["final_mark_id"], "lesson_date"),
    "staff_assignment": ("staff_assignments", ["group_id", "staff_id", "valid_from"], None),
    "student_membership": ("student_memberships", ["group_id", "student_id", "valid_from"], None),
}
LASTING_IDS = ("department", "staff", "parent", "class")
RAW_TABLES = {"raw_attendance": ("id", "attendance_date"), "raw_timetable": ("lesson_id", "lesson_date"),
              "raw_marks_current": ("id", "mark_date")}


def together(*steps: Callable):
    """Results of independent steps, whose Spark jobs run side by side."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return list(pool.map(lambda step: step(), steps))


# ---------------------------------------------------------------- raw tables

def months_of(*dates: DataFrame) -> list[str]:
    """Distinct months of one-column tables of dates: a handful for a load."""
    return sorted(r[0] for r in reduce(DataFrame.union, dates).select(month_of(dates[0].columns[0])).distinct().collect() if r[0])


def _merge_raw(store: Store, table: str, date_col: str, feed: DataFrame, content, with_lineage, plain_rows, fields, raw_cols) -> Written:
    if not store.has(table):
        return store.write(table, content(feed), date_col, complete=with_lineage)
    loads = plain_rows(feed)
    months = months_of(loads.select(date_col))
    merged = raw.merge_loads(store.read(table, months), loads, RAW_TABLES[table], fields, raw_cols)
    return store.write(table, merged, date_col, months, complete=with_lineage)


def _reload_marks(store: Store, loads: DataFrame, cfg) -> Written:
    """Marks of the dates that the loads cover are what the loads returned; others stay."""
    if not store.has("raw_marks_current"):
        return store.write("raw_marks_current", raw.marks_content(loads, cfg), "mark_date", complete=raw.marks_with_lineage)
    new = raw.land_marks_current(loads, cfg)
    covered = raw.mark_load_windows(loads, cfg).select(F.explode(F.sequence("cover_from", "cover_to")).alias("mark_date")).distinct()
    months = months_of(covered, new.select("mark_date"))
    kept = store.read("raw_marks_current", months).join(covered, "mark_date", "left_anti").join(
        new.select("id", "mark_date"), ["id", "mark_date"], "left_anti")
    return store.write("raw_marks_current", kept.select(*new.drop("month").columns).unionByName(new.drop("month")), "mark_date", months)


def last_load_day(store: Store):
    """Day of the newest load in the store, None at first."""
    return store.read("loaded").agg(F.max("fetch_day")).first()[0] if store.has("loaded") else None


def ingest(store: Store, feeds: Feeds, as_of, cfg) -> int:
    """Merge the loads that the store has not seen, up to and including ``as_of``; returns their number."""
    last = last_load_day(store)
    new = F.col("fetch_day") <= F.lit(as_of)
    if last is not None:
        new &= F.col("fetch_day") > F.lit(last)
    attendance, timetable, marks = (feed.filter(new) for feed in (feeds.attendance, feeds.timetable, feeds.marks))
    loaded = reduce(DataFrame.unionByName, [
        feed.groupBy("fetch_day").agg(F.count(F.lit(1)).alias("fetched")).select(F.lit(name).alias("endpoint"), "fetch_day", "fetched")
        for name, feed in (("attendance", attendance), ("schedule", timetable), ("marks_current", marks))])
    n = loaded.count()
    if n:
        store.commit(f"loads up to {as_of}", together(
            lambda: store.write("loaded", loaded if last is None else store.read("loaded").drop("part").unionByName(loaded)),
            lambda: _merge_raw(store, "raw_attendance", "attendance_date", attendance, raw.attendance_content, raw.attendance_with_lineage,
                               raw.attendance_plain_rows, raw.ATTENDANCE_FIELDS, raw.ATTENDANCE_RAW),
            lambda: _merge_raw(store, "raw_timetable", "lesson_date", timetable, raw.timetable_content, raw.timetable_with_lineage,
                               raw.timetable_plain_rows, raw.TIMETABLE_FIELDS, raw.TIMETABLE_RAW),
            lambda: _reload_marks(store, marks, cfg),
        ))
    return n


# ---------------------------------------------------------------- following changes

def having(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of a table whose key is among ``keys`` (columns of the same names)."""
    return table.join(keys, keys.columns, "left_semi")


def without(table: DataFrame, keys: DataFrame) -> DataFrame:
    return table.join(keys, keys.columns, "left_anti")


def either(*tables: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, tables).distinct()


def differing(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two small tables has."""
    return old.subtract(new).union(new.subtract(old))


class Refresh:
    """The core tables after a refresh, next to what the last one stored.

    ``feeds`` gives the snapshots and workbooks of the day; the rest is in the
    store. ``scratch`` is a folder for the lists of touched ids.
    """

    def __init__(self, store: Store, feeds: Feeds, scratch: str, cfg: SchoolConfig = DEFAULT, snapshot_day="2026-03-02"):
        self.store, self.scratch = store, scratch
        self.since = store.last("core")
        self.written: dict[str, Written] = {}
        # No layer is staged: each is written once, to its place in the store.
        ids = {CORE_TABLES[t][0]: self.old(t) for t in LASTING_IDS} if self.since else {}
        self.school = School(feeds, cfg, snapshot_day, stored=ids)
        for table in RAW_TABLES:
            setattr(self.school, table, store.read(table).drop("part"))
        # Read by several dimensions.
        self.keep_layers("sheet_header_map")
        self.keep_layers("raw_subjects", "raw_students", "raw_staff", "raw_staff_positions")

    def old(self, table: str) -> DataFrame:
        return self.store.read(table, version=self.since).drop("part")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """A list of touched ids, written so that it is found once and its size is known."""
        path = f"{self.scratch}/{name}"
        write_table(df, path, mode="errorifexists")
        return read_back(self.store.spark, path)

    def keep_layers(self, *names: str) -> None:
        for name, df in zip(names, together(*[partial(self.keep, n, getattr(self.school, n)) for n in names])):
            setattr(self.school, name, df)

    def put_layers(self, *tables: str) -> None:
        """Write whole tables that do not depend on each other."""
        together(*[lambda t=t: self.put(t, getattr(self.school, CORE_TABLES[t][0])) for t in tables])

    def put(self, table: str, df: DataFrame, months: list[str] | None = None) -> None:
        """Write a table's new files, and let the school's later layers read them."""
        attr, _, date_col = CORE_TABLES[table]
        new = self.written[table] = self.store.write(table, df, date_col, months)
        now = self.store.written(new)
        if months is not None:
            others = [p for p in self.store.tables()[table][1] if p not in months]
            now = now.unionByName(self.store.read(table, others))
        setattr(self.school, attr, now.drop("part"))
        if table == "lesson":
            self.school.lessons = now.select(*core.LESSON_COLS)

    def replace(self, table: str, touched: DataFrame, rows: DataFrame) -> None:
        """Put new rows of the touched keys in the place of the old ones, in the months where either lie."""
        date_col = CORE_TABLES[table][2]
        rows = self.keep(f"{table}_rows", rows)
        if date_col is None:
            self.put(table, without(self.old(table), touched).select(*rows.columns).unionByName(rows))
            return
        months = months_of(having(self.store.read(table), touched).select(date_col), rows.select(date_col))
        if months:
            stored = self.store.read(table, months)
            self.put(table, without(stored, touched).select(*rows.columns).unionByName(rows), months)

    def changed(self, table: str, *also: str) -> DataFrame:
        """Old and new versions of the raw rows that changed since the last refresh."""
        months = self.store.changed_parts(table, self.since)
        old, new = self.store.read(table, months, self.since), self.store.read(table, months)
        same = [*RAW_TABLES[table], "source_hash", *also]
        return without(old, new.select(*same)).unionByName(without(new, old.select(*same)))

    def run(self) -> dict[str, Written]:
        """Write every core table, or its changes; nothing is current until they are committed."""
        self.put_layers("department", "work_form", "student", "staff", "parent", "class")
        self.put_layers("subject", "staff_department", "student_parent", "class_teacher", "enrolment", "role")
        if self.since:
            self.refresh_facts()
        else:
            self.put_layers("teaching_group", "timetable", "lesson")
            self.put_layers("lesson_staff", "attendance_event", "mark_current", "mark_final", "student_membership")
            self.put_layers("staff_assignment")
        return self.written

    def refresh_facts(self) -> None:
        s = self.school
        slot = ("lesson_id", "schedule_id", "group_id")
        slots, attendance, marks, people, titles = together(
            lambda: self.keep("slots", self.changed("raw_timetable").select(*slot).distinct()),
            lambda: self.keep("attendance", self.changed("raw_attendance").select("id", "student_id", "lesson_id").distinct()),
            lambda: self.keep("marks", self.changed("raw_marks_current", "src_day").select("id").distinct()),
            lambda: self.keep("people", differing(self.old("student").select("student_id"), s.students.select("student_id"))),
            lambda: self.keep("titles", differing(core.subject_by_title(self.old("subject")), core.subject_by_title(s.subjects))
                              .select("_title").distinct()))
        lessons = slots.select("lesson_id").distinct()
        # Groups and timetable slots: those of changed lessons, and those whose subject is another now.
        titled = having(s.raw_timetable.select(*slot, clean_text("subject_name").alias("_title")), titles)

        def of_lessons(table: str, key: str, build: Callable) -> None:
            touched = self.keep(key, either(slots.select(key), titled.select(key)))
            self.replace(table, touched, build(having(s.raw_timetable, touched), s.subjects))

        together(lambda: of_lessons("teaching_group", "group_id", core.teaching_groups),
                 lambda: of_lessons("timetable", "schedule_id", core.timetable),
                 lambda: self.replace("lesson", lessons, core.lessons_with_staff_map(having(s.raw_timetable, lessons))))
        together(self.teaching, lambda: self.attendance(attendance, people, titles, lessons),
                 lambda: self.memberships(attendance, people, lessons), lambda: self.marks(marks, people), self.final_marks)

    def teaching(self) -> None:
        """Who taught which lesson and group follows from the lessons, which are few beside the attendance."""
        self.put_layers("lesson_staff")
        self.put_layers("staff_assignment")

    def final_marks(self) -> None:
        """Final marks come as whole snapshots; only months in which one differs are written."""
        final = self.keep("final_marks", self.school.final_marks)
        months = months_of(differing(self.old("mark_final"), final).select("lesson_date"))
        if months:
            self.put("mark_final", final.filter(month_of("lesson_date").isin(months)), months)

    def attendance(self, changed: DataFrame, people: DataFrame, titles: DataFrame, lessons: DataFrame) -> None:
        """Attendance events of changed rows and of all rows that compete with them for a student's place in a lesson."""
        s = self.school
        rows = s.raw_attendance.select("id", "student_id", "lesson_id", clean_text("subject_name").alias("_title"))
        new_lessons = without(having(s.lessons.select("lesson_id"), lessons), self.old("lesson").select("lesson_id"))
        changed = either(changed, *[having(rows, k).select(*changed.columns) for k in (people, titles, new_lessons) if not k.isEmpty()])
        places = ["student_id", "lesson_id"]
        touched = self.keep("attendance_ids", either(
            changed.select("id"), having(rows, changed.select(*places).distinct()).select("id")).filter("id is not null"))
        compared = self.keep("attendance_places", having(rows, touched).select(*places).distinct())
        events = core.attendance_events(having(s.raw_attendance, compared), s.students, s.lessons, s.subjects, s.cfg)
        ids = touched.withColumnRenamed("id", "attendance_id")
        self.replace("attendance_event", ids, having(events, ids))

    def memberships(self, changed: DataFrame, people: DataFrame, lessons: DataFrame) -> None:
        """Stretch memberships over new dates; work out again those that may have lost a date."""
        s, owner = self.school, ["group_id", "student_id"]
        # A slot that moved to another group takes all its lessons with it.
        slot = ["schedule_id", "group_id"]
        moved = differing(self.old("timetable").select(*slot), s.timetable.select(*slot)).select("schedule_id").distinct()
        touched = self.keep("member_lessons", either(
            changed.select("lesson_id"), lessons, having(s.lessons.select("schedule_id", "lesson_id"), moved).select("lesson_id")))
        before, after = (
            self.keep(name, groups.membership_points(having(rows.select("student_id", "lesson_id"), touched), *tables).distinct())
            for name, rows, *tables in (
                ("dates_before", self.store.read("raw_attendance", version=self.since), self.old("lesson"), self.old("timetable"), self.old("student")),
                ("dates_after", s.raw_attendance, s.lessons, s.timetable, s.students)))
        stored = self.old("student_membership")

        def dates(students: DataFrame) -> DataFrame:
            return groups.membership_points(having(s.raw_attendance, students), s.lessons, s.timetable, s.students)

        again = before.subtract(after).select(*owner)
        if not people.isEmpty():
            again = again.unionByName(having(stored, people).select(*owner)).unionByName(dates(people).select(*owner))
        again = self.keep("memberships", again.distinct())
        new = after.subtract(before).select(*owner, F.col("lesson_date").alias("valid_from"), F.col("lesson_date").alias("valid_to"))
        merged = merge_islands(without(stored.unionByName(new), again), owner, s.cfg.gap_days)
        if not again.isEmpty():
            cut = date_islands(having(dates(again.select("student_id").distinct()), again), owner, "lesson_date", s.cfg.gap_days)
            merged = merged.unionByName(cut)
        self.put("student_membership", merged)

    def marks(self, changed: DataFrame, people: DataFrame) -> None:
        """Current marks that were loaded again, or whose student, group or work form is another now."""
        s = self.school
        rows = s.raw_marks_current.select("id", F.col("id_student").alias("student_id"), F.col("group_name").alias("_gname"),
                                          F.col("form").try_cast("bigint").alias("form_id"))
        named = differing(core.group_by_name(self.old("teaching_group")), core.group_by_name(s.teaching_groups)).select("_gname").distinct()
        weighed = differing(*[t.select("form_id", "weight_pct") for t in (self.old("work_form"), s.work_forms)]).select("form_id").distinct()
        touched = self.keep("mark_ids", either(changed, *[having(rows, k).select("id") for k in (people, named, weighed)]))
        marks = core.current_marks(having(s.raw_marks_current, touched), s.students, s.teaching_groups, s.work_forms, s.cfg)
        self.replace("mark_current", touched.withColumnRenamed("id", "mark_id"), marks)


def violations(rows: DataFrame, keys: Sequence[str], *parents: DataFrame) -> tuple[int, int]:
    """Number of rows, and of repeated or missing keys and rows that lack a parent (tables of one column)."""
    # Only a director has no programme.
    bad = [F.col(k).isNull() for k in keys if k != "programme_code"]
    for i, parent in enumerate(parents):
        rows = rows.join(parent.withColumn(f"found{i}", F.lit(True)), parent.columns, "left")
        bad.append(F.col(f"found{i}").isNull())
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(reduce(Column.__or__, bad)).alias("bad"))
    found = per_key.agg(F.sum("n").alias("n"), (F.sum("bad") + F.count_if(F.col("n") > 1)).alias("bad")).first()
    return found.n or 0, found.bad or 0


def check(refresh: Refresh) -> list[tuple[str, int, int]]:
    """Rows and violations of each table's new files; attendance needs its lesson and student."""
    s, written = refresh.school, refresh.written
    parents = {"attendance_event": (s.lessons.select("lesson_id"), s.students.select("student_id"))}
    found = together(*[partial(violations, refresh.store.written(new), CORE_TABLES[t][1], *parents.get(t, ())) for t, new in written.items()])
    return [(t, *f) for t, f in zip(written, found)]
