"""Departments, classes, homeroom teachers and enrolments kept from one workbook snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.functions.text import digits_to_int, strip
from classledger.operators.merge import upsert
from classledger.plans import core, raw
from classledger.sources.sheets import header_map


def read_structure(sheets: DataFrame, payloads: DataFrame, snapshot_day, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The school's structure after loading one snapshot over the ``stored`` one.

    Ids of departments and classes never change, and nothing is removed. A class
    takes the snapshot's cohort; its teacher is looked up among the staff of all
    snapshots and stays as before if none is found. Enrolments add up: a student
    who moves stays enrolled in the old class as well. ``staff`` and ``pupils``
    are the newest row of everyone, which the next load needs for that.
    """
    stored = stored or {}
    headers = header_map(sheets)
    staff = raw.land_staff(sheets, snapshot_day, headers).select("staff_email", "staff_id", "staff_name")
    if "staff" in stored:
        staff = upsert(stored["staff"], staff, ["staff_email"])
    landed = raw.land_classes(sheets, staff, snapshot_day, headers)

    found = landed.select(strip("title").alias("class_code"), digits_to_int("cohort").cast("int").alias("_cohort"),
                          "homeroom_email", F.lit(True).alias("_found"))
    classes = core.classes(landed, stored["classes"].select("class_id", "class_code", "cohort") if "classes" in stored else None)
    classes = classes.join(found, "class_code", "left")
    teacher = F.col("homeroom_email")
    if "classes" in stored:
        classes = classes.join(stored["classes"].select("class_code", F.col("homeroom_email").alias("_before")), "class_code", "left")
        teacher = F.coalesce(teacher, "_before")
    classes = classes.select("class_id", "class_code", F.when(F.col("_found"), F.col("_cohort")).otherwise(F.col("cohort")).alias("cohort"),
                             teacher.alias("homeroom_email"))

    pupils = raw.land_students(sheets, snapshot_day, headers).select(
        "student_id", strip("class_name").alias("class_code"), (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias("named"))
    if "pupils" in stored:
        both = stored["pupils"].withColumn("_load", F.lit(0)).unionByName(pupils.withColumn("_load", F.lit(1)))
        pupils = both.groupBy("student_id").agg(F.max_by("class_code", "_load").alias("class_code"), F.bool_or("named").alias("named"))
    enrolments = pupils.filter("named").join(classes.select("class_code"), "class_code", "left_semi").select("student_id", "class_code")
    if "enrolments" in stored:
        enrolments = stored["enrolments"].unionByName(enrolments).distinct()
    positions = raw.land_staff_positions(sheets, snapshot_day, headers)
    return {
        "departments": core.departments(raw.land_subjects(payloads), positions, stored.get("departments")),
        "classes": classes, "enrolments": enrolments, "staff": staff, "pupils": pupils,
    }


def structure_changes(before: dict[str, DataFrame], after: dict[str, DataFrame], seen: dict[str, DataFrame]) -> DataFrame:
    """One row per department and class: what it is now, and whether the last snapshot (``seen``, taken alone) changed it."""

    def units(of: dict[str, DataFrame]) -> DataFrame:
        students = of["enrolments"].groupBy("class_code").agg(F.count(F.lit(1)).alias("students"))
        none = F.lit(None)
        departments = of["departments"].select(
            F.lit("department").alias("kind"), F.col("department_name").alias("name"), F.col("department_id").alias("core_id"),
            none.cast("int").alias("cohort"), none.cast("string").alias("homeroom_email"), none.cast("bigint").alias("students"))
        return departments.unionByName(of["classes"].join(students, "class_code", "left").select(
            F.lit("class").alias("kind"), F.col("class_code").alias("name"), F.col("class_id").alias("core_id"), "cohort",
            "homeroom_email", F.coalesce("students", F.lit(0)).alias("students")))

    keys = ["kind", "name"]
    values = F.struct("cohort", "homeroom_email", "students")
    old = units(before).select(*keys, values.alias("_old"))
    named = units(seen).select(*keys, F.lit(True).alias("_seen"))
    change = (F.when(F.col("_old").isNull(), "new").when(F.col("_seen").isNull(), "kept")
              .when(F.col("_old").eqNullSafe(values), "same").otherwise("changed"))
    now = units(after)
    return now.join(old, keys, "left").join(named, keys, "left").select(*now.columns, change.alias("change"))
