"""Core layer: conformed dimensions and facts built from the raw tables.

Each builder is a pure function of DataFrames. Dimension lookups are plain
equi-joins; adaptive execution broadcasts a side only when its measured size
is under the broadcast threshold, and otherwise falls back to a shuffle join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.config import DEFAULT, PROGRAMMES, SchoolConfig
from classledger.functions.dates import period_id
from classledger.functions.text import clean_text, digits_to_int, is_all_digits, programme_code, strip
from classledger.functions.values import assessment_label, flag, status_code, weight_pct
from classledger.operators.merge import assign_keys
from classledger.operators.ranking import pick_best
from classledger.sources.tables import literal_table


def _empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return literal_table(spark, [], schema)


# ---------------------------------------------------------------- code tables

def programme_table(spark: SparkSession, programmes: dict = PROGRAMMES) -> DataFrame:
    return literal_table(spark, sorted(programmes.items()), "programme_code string, programme_name string")


def period_table(spark: SparkSession, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    rows = [(p.period_id, p.period_name, p.school_year, p.start_date, p.end_date) for p in cfg.periods]
    return literal_table(spark, rows, "period_id bigint, period_name string, school_year string, start_date date, end_date date")


def status_table(spark: SparkSession) -> DataFrame:
    from classledger.config import ATTENDANCE_STATUSES
    rows = [(k, en, ru) for k, (en, ru) in ATTENDANCE_STATUSES.items()]
    return literal_table(spark, rows, "status_code smallint, name_en string, name_ru string")


# ---------------------------------------------------------------- reference dimensions

def departments(raw_subjects: DataFrame, raw_positions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct non-blank department names (case-sensitive) with stable surrogate ids."""
    names = (
        raw_subjects.select(clean_text("department").alias("department_name"))
        .unionByName(raw_positions.select(clean_text("department").alias("department_name")))
        .filter(F.col("department_name").isNotNull())
        .distinct()
    )
    if existing is None:
        existing = _empty_like(names.sparkSession, "department_id bigint, department_name string")
    return assign_keys(existing, names, "department_name", "department_id")


def subjects(raw_subjects: DataFrame, depts: DataFrame) -> DataFrame:
    d = depts.select(F.col("department_name").alias("_dn"), "department_id")
    s = raw_subjects.select(
        F.col("id").alias("subject_id"),
        clean_text("title").alias("subject_title"),
        flag("in_curriculum").alias("in_curriculum"),
        flag("in_olymp").alias("in_olymp"),
        clean_text("department").alias("_dn"),
        flag("closed").alias("is_closed"),
    )
    return s.join(d, "_dn", "left").select(
        "subject_id", "subject_title", "in_curriculum", "in_olymp", "department_id", "is_closed"
    )


def work_forms(raw_forms: DataFrame) -> DataFrame:
    return raw_forms.select(
        F.col("id_form").alias("form_id"),
        clean_text("form_name").alias("form_name"),
        clean_text("form_description").alias("form_description"),
        flag("form_control").alias("is_control"),
        F.coalesce(weight_pct("form_weight"), F.lit(0)).alias("weight_pct"),
        F.col("form_percent").cast("int").alias("form_percent_raw"),
        F.col("form_created").alias("created_at_src"),
        F.col("form_archived").alias("archived_at_src"),
        F.col("form_deleted").alias("deleted_at_src"),
    )


# ---------------------------------------------------------------- people

def students(raw_students: DataFrame) -> DataFrame:
    return raw_students.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select(
        "student_id", "first_name", "last_name", "gender", "dob",
        clean_text("email").alias("email"),
        programme_code("program").alias("programme_code"),
        digits_to_int("cohort").cast("int").alias("cohort"),
        F.lit(True).alias("active"),
    )


def staff(raw_staff: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Staff keyed by e-mail with stable surrogate ids; a new non-NULL sheet id replaces the old one."""
    src = raw_staff.filter(F.col("staff_name").isNotNull()).select(
        F.col("staff_email").alias("email"),
        F.col("staff_id").alias("external_staff_id"),
        "staff_name", "gender",
    )
    schema = ("staff_id bigint, external_staff_id bigint, staff_name string, email string, gender string, "
              "dob date, phone string, active boolean")
    if existing is None:
        existing = _empty_like(raw_staff.sparkSession, schema)
    keyed = assign_keys(
        existing.select("staff_id", "email"), src.select("email"), "email", "staff_id"
    )
    old = existing.select("email", F.col("external_staff_id").alias("_old_ext"), F.col("staff_name").alias("_old_name"),
                          F.col("gender").alias("_old_gender"))
    # People who left the sheet keep their row as it was.
    return keyed.join(src, "email", "left").join(old, "email", "left").select(
        "staff_id",
        F.coalesce("external_staff_id", "_old_ext").alias("external_staff_id"),
        F.coalesce("staff_name", "_old_name").alias("staff_name"), "email",
        F.when(F.col("staff_name").isNull(), F.col("_old_gender")).otherwise(F.col("gender")).alias("gender"),
        F.lit(None).cast("date").alias("dob"), F.lit(None).cast("string").alias("phone"), F.lit(True).alias("active"),
    )


def staff_departments(raw_positions: DataFrame, core_staff: DataFrame, depts: DataFrame) -> DataFrame:
    p = raw_positions.filter(clean_text("department").isNotNull()).select(
        "staff_email", clean_text("department").alias("department_name"), "position_key",
        clean_text("position").alias("position_title"),
    )
    j = (
        p.join(core_staff.select(F.col("email").alias("staff_email"), "staff_id"), "staff_email")
        .join(depts, "department_name")
    )
    best = pick_best(j, ["staff_id", "department_id"], [F.col("position_key").desc()])
    return best.select("staff_id", "department_id", "position_title")


def parents(raw_parents: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Parents from new e-mails only; existing rows never change."""
    src = raw_parents.select(
        F.coalesce("parent_name", F.lit("")).alias("parent_name"),
        F.col("parent_email").alias("email"),
        F.lit(None).cast("string").alias("phone"),
        F.lit(True).alias("active"),
    )
    schema = "parent_id bigint, parent_name string, email string, phone string, active boolean"
    if existing is None:
        existing = _empty_like(raw_parents.sparkSession, schema)
    return assign_keys(existing, src, "email", "parent_id").select("parent_id", "parent_name", "email", "phone", "active")


def student_parents(raw_links: DataFrame, core_parents: DataFrame, core_students: DataFrame) -> DataFrame:
    links = raw_links.filter(F.col("student_id").isNotNull()).join(
        core_students.select("student_id"), "student_id", "left_semi"
    )
    return links.join(
        core_parents.select(F.col("email").alias("parent_email"), F.col("parent_id").alias("_pid")), "parent_email"
    ).select("student_id", F.col("_pid").alias("parent_id")).distinct()


def classes(raw_classes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    src = raw_classes.select(
        strip("title").alias("class_code"), digits_to_int("cohort").cast("int").alias("cohort")
    ).dropDuplicates(["class_code"])
    if existing is None:
        existing = _empty_like(raw_classes.sparkSession, "class_id bigint, class_code string, cohort int")
    return assign_keys(existing, src, "class_code", "class_id").select("class_id", "class_code", "cohort")


def class_teachers(raw_classes: DataFrame, core_staff: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Open homeroom-teacher interval per class; the teacher by e-mail, else by the sheet id."""
    c = raw_classes.select(
        strip("title").alias("class_code"), F.lower("homeroom_email").alias("_em"), F.col("homeroom_staff_id").alias("_ext")
    )
    by_email = core_staff.groupBy(F.col("email").alias("_em")).agg(F.min("staff_id").alias("_s1"))
    by_ext = core_staff.filter(F.col("external_staff_id").isNotNull()).groupBy(
        F.col("external_staff_id").alias("_ext")).agg(F.min("staff_id").alias("_s2"))
    j = c.join(by_email, "_em", "left").join(by_ext, "_ext", "left")
    out = j.select("class_code", F.coalesce("_s1", "_s2").alias("staff_id")).filter(F.col("staff_id").isNotNull())
    return out.select(
        "class_code", "staff_id", F.lit(cfg.year_start).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )


def enrolments(raw_students: DataFrame, core_students: DataFrame, core_classes: DataFrame,
               cfg: SchoolConfig = DEFAULT) -> DataFrame:
    s = raw_students.select("student_id", strip("class_name").alias("class_code")).join(
        core_students.select("student_id"), "student_id", "left_semi"
    )
    return s.join(core_classes.select("class_code"), "class_code", "left_semi").select(
        "student_id", "class_code", F.lit(cfg.year_start).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )


# ---------------------------------------------------------------- timetable

def subject_by_title(core_subjects: DataFrame) -> DataFrame:
    return core_subjects.filter(F.col("subject_title").isNotNull()).groupBy(
        F.col("subject_title").alias("_title")).agg(F.min("subject_id").alias("subject_id"))


def _latest(raw_timetable: DataFrame, key: str) -> DataFrame:
    return pick_best(raw_timetable.filter(F.col(key).isNotNull()), [key],
                     [F.col("lesson_date").desc(), F.col("lesson_id").desc()])


def teaching_groups(raw_timetable: DataFrame, core_subjects: DataFrame) -> DataFrame:
    g = _latest(raw_timetable, "group_id").select(
        "group_id", clean_text("group_name").alias("group_name"), clean_text("subject_name").alias("_title")
    )
    return g.join(subject_by_title(core_subjects), "_title", "left").select(
        "group_id", "group_name", "subject_id", F.lit(True).alias("active")
    )


def timetable(raw_timetable: DataFrame, core_subjects: DataFrame) -> DataFrame:
    s = _latest(raw_timetable, "schedule_id").select(
        "schedule_id", "group_id", clean_text("subject_name").alias("_title"), clean_text("room").alias("room"),
        "replaced_schedule_id", "schedule_start", "schedule_finish",
    )
    return s.join(subject_by_title(core_subjects), "_title", "left").select(
        "schedule_id", "group_id", "subject_id", "room", "replaced_schedule_id", "schedule_start", "schedule_finish"
    )


def lessons_with_staff_map(raw_timetable: DataFrame) -> DataFrame:
    """One row per lesson id (latest date), keeping the staff map of that raw row."""
    best = pick_best(raw_timetable, ["lesson_id"], [F.col("lesson_date").desc()])
    return best.select(
        "lesson_id", "schedule_id", "lesson_date", "day_number", "lesson_start", "lesson_finish",
        flag("is_replacement").alias("is_replacement"), "replaced_schedule_id", "staff_map",
    )


LESSON_COLS = ("lesson_id", "schedule_id", "lesson_date", "day_number", "lesson_start", "lesson_finish",
               "is_replacement", "replaced_schedule_id")


def lessons(raw_timetable: DataFrame) -> DataFrame:
    return lessons_with_staff_map(raw_timetable).select(*LESSON_COLS)


def lesson_staff(lessons_full: DataFrame, core_staff: DataFrame) -> DataFrame:
    keys = lessons_full.select("lesson_id", F.explode(F.map_keys("staff_map")).alias("_k")).filter(is_all_digits("_k"))
    keys = keys.withColumn("external_staff_id", F.col("_k").try_cast("bigint"))
    return keys.join(core_staff.select("external_staff_id", "staff_id"), "external_staff_id").select(
        "lesson_id", "staff_id"
    ).distinct().withColumn("is_primary", F.lit(True))


# ---------------------------------------------------------------- facts

def attendance_events(raw_attendance: DataFrame, core_students: DataFrame, core_lessons: DataFrame,
                      core_subjects: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    a = (
        raw_attendance.join(core_students.select("student_id"), "student_id", "left_semi")
        .join(core_lessons.select("lesson_id"), "lesson_id", "left_semi")
    )
    # The subject's id is looked up first, so that its title is not shuffled.
    a = a.withColumn("_title", clean_text("subject_name")).join(subject_by_title(core_subjects), "_title", "left").select(
        F.col("id").alias("attendance_id"), "student_id", "lesson_id", "attendance_date",
        status_code("status").alias("status_code"),
        period_id("attendance_date", cfg.periods).alias("period_id"), "subject_id",
        F.col("grade").alias("grade_cohort"), F.col("student").alias("student_name_src"),
    )
    a = pick_best(a, ["student_id", "lesson_id"], [F.col("attendance_date").desc(), F.col("attendance_id").desc()])
    return pick_best(a, ["attendance_id"], [F.col("attendance_date").desc(), F.col("lesson_id").desc()])


def group_by_name(core_groups: DataFrame) -> DataFrame:
    return core_groups.filter(F.col("group_name").isNotNull()).groupBy(
        F.col("group_name").alias("_gname")).agg(F.min("group_id").alias("group_id"))


def mark_fields(raw_marks: DataFrame, core_students: DataFrame, cfg: SchoolConfig = DEFAULT, keep=()) -> DataFrame:
    """Cleaned marks of known students, one per raw row, with the columns of ``keep`` carried along."""
    m = raw_marks.join(core_students.select(F.col("student_id").alias("id_student")), "id_student", "left_semi")
    scheme = clean_text("assesment")
    digits = F.col("form").rlike(r"\A[0-9]+\z")
    return m.select(
        F.col("id").alias("mark_id"), F.col("id_student").alias("student_id"), F.col("group_name").alias("_gname"),
        period_id("mark_date", cfg.periods).alias("period_id"),
        clean_text("group_name").alias("group_name_snapshot"),
        F.col("mark_date").alias("lesson_date"), F.col("created").alias("created_at_src"), "value",
        assessment_label(scheme, F.col("value")).alias("assessment"),
        scheme.alias("assessment_scheme"),
        flag("control").alias("is_control"),
        F.when(digits, F.col("form").try_cast("bigint")).alias("form_id"),
        F.when(~digits | F.col("form").isNull(), clean_text("form")).alias("form_name_raw"),
        F.col("weight").alias("weight_raw"),
        "src_day", *keep,
    )


def resolve_marks(marks: DataFrame, core_groups: DataFrame, core_forms: DataFrame, keep=()) -> DataFrame:
    """Marks with their group and effective weight looked up."""
    f = core_forms.select("form_id", F.col("weight_pct").alias("_form_w"))
    j = marks.join(group_by_name(core_groups), "_gname", "left").join(f, "form_id", "left")
    return j.select(
        "mark_id", "student_id", "group_id", "period_id", "group_name_snapshot", "lesson_date", "created_at_src",
        "value", "assessment", "assessment_scheme", "is_control", "form_id", "form_name_raw", "weight_raw",
        F.coalesce(weight_pct("weight_raw"), F.col("_form_w")).alias("weight_pct"), *keep,
    )


def current_marks(raw_marks: DataFrame, core_students: DataFrame, core_groups: DataFrame,
                  core_forms: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    m = mark_fields(raw_marks, core_students, cfg)
    m = pick_best(m, ["mark_id"], [F.col("src_day").desc(), F.col("lesson_date").desc()])
    return resolve_marks(m, core_groups, core_forms)


def final_marks(raw_final: DataFrame, core_students: DataFrame, core_subjects: DataFrame,
                core_groups: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    m = raw_final.join(core_students.select(F.col("student_id").alias("id_student")), "id_student", "left_semi")
    m = pick_best(m, ["id"], [F.col("created_date").desc()])
    known = core_subjects.select(F.col("subject_id").alias("_given"), F.lit(True).alias("_known"))
    by_title = subject_by_title(core_subjects).withColumnRenamed("subject_id", "_by_title")
    j = (
        m.withColumn("_given", F.col("subject_id")).withColumn("_title", clean_text("subject_title"))
        .withColumn("_gname", F.col("group_name"))
        .join(known, "_given", "left")
        .join(by_title, "_title", "left")
        .join(group_by_name(core_groups), "_gname", "left")
    )
    return j.select(
        F.col("id").alias("final_mark_id"), F.col("id_student").alias("student_id"), "group_id",
        F.when(F.col("_known"), F.col("_given")).otherwise(F.col("_by_title")).alias("subject_id"),
        period_id("created_date", cfg.periods).alias("period_id"),
        clean_text("group_name").alias("group_name_snapshot"),
        F.col("created_date").alias("lesson_date"),
        F.round("value", 2).try_cast("decimal(6,2)").alias("value"),
        clean_text("final_criterion").alias("final_criterion_raw"),
        clean_text("assesment").alias("assessment_scheme"),
        F.col("created").alias("created_at_src"),
    )


# ---------------------------------------------------------------- roles

def assign_roles(roles: DataFrame, core_staff: DataFrame, programmes: dict = PROGRAMMES) -> DataFrame:
    """Coordinator and director appointments resolved to staff ids.

    Rows apply in (valid_from, staff_email, note NULL first) order: unknown
    programmes skip, a (programme, staff) pair already taken skips, and only the
    first resolvable director is kept.
    """
    r = roles.select(
        F.lower(F.trim("role")).alias("role"),
        F.upper(strip("programme")).alias("_prog"),
        F.lower(strip("staff_email")).alias("email"),
        "is_primary", "note", "valid_from", F.col("staff_email").alias("_raw_email"),
    ).join(core_staff.select("email", "staff_id"), "email")
    order = [F.col("valid_from"), F.col("_raw_email"), F.col("note").asc_nulls_first(), F.col("is_primary").desc()]
    coord = r.filter((F.col("role") == "coordinator") & F.col("_prog").isin(*programmes))
    coord = pick_best(coord, ["_prog", "staff_id"], order).withColumn("programme_code", F.col("_prog"))
    director = pick_best(r.filter(F.col("role") == "director"), ["role"], order).withColumn(
        "programme_code", F.lit(None).cast("string"))
    cols = ["role", "programme_code", "staff_id", "is_primary", "note", "valid_from"]
    return coord.select(*cols).unionByName(director.select(*cols)).withColumn("valid_to", F.lit(None).cast("date"))


def as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d
