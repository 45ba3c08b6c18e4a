"""Student follow-up: grade book, report cards, absence rates, and what homeroom teachers and parents are told."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.functions.dates import local_date, week_monday
from classledger.functions.text import strip
from classledger.sources.tables import literal_table


def grade_book(current_marks: DataFrame, final_marks: DataFrame) -> DataFrame:
    """Per student, group, period and assessment scheme: the weighted mean of current marks beside the final mark.

    Marks without a group or period are left out; a NULL scheme is one of its
    own. Both facts are stacked and grouped once, so a student with only one
    kind of mark keeps a row. Sums are exact decimals, so reruns agree.
    """
    keys = ["student_id", "group_id", "period_id", "assessment_scheme"]
    none = F.lit(None)
    current = current_marks.select(
        *keys, F.lit(1).alias("mark"), F.col("weight_pct").isNull().cast("int").alias("unweighted"),
        F.when(F.col("value").isNotNull(), F.col("weight_pct")).cast("bigint").alias("weight"),
        (F.col("value") * F.col("weight_pct")).alias("weighted"), none.cast("decimal(6,2)").alias("final"))
    final = final_marks.select(
        *keys, F.lit(0).alias("mark"), F.lit(0).alias("unweighted"), none.cast("bigint").alias("weight"),
        none.cast("int").alias("weighted"), F.col("value").alias("final"))
    rows = current.unionByName(final).filter(F.col("group_id").isNotNull() & F.col("period_id").isNotNull())
    g = rows.groupBy(*keys).agg(
        F.sum("mark").alias("marks"), F.sum("unweighted").alias("unweighted"), F.sum("weight").alias("_w"),
        F.sum("weighted").alias("_wv"), F.sum("final").alias("_f"), F.count("final").alias("_n"))
    return g.select(
        "student_id", "group_id", F.col("period_id").cast("bigint").alias("period_id"), "assessment_scheme", "marks", "unweighted",
        F.when(F.col("_w") != 0, F.col("_wv").cast("double") / F.col("_w")).alias("weighted_mean"),
        F.when(F.col("_n") > 0, F.col("_f").cast("double") / F.col("_n")).alias("final_mean"))


def parent_contacts(student_parents: DataFrame, parents: DataFrame) -> DataFrame:
    """Per student with parents: ``parent_emails``, each address once, in order."""
    return student_parents.join(parents.select("parent_id", "email"), "parent_id").groupBy("student_id").agg(
        F.sort_array(F.collect_set("email")).alias("parent_emails"))


def homeroom_absences(events: DataFrame, students: DataFrame, enrolments: DataFrame, class_teachers: DataFrame,
                      staff: DataFrame, student_parents: DataFrame, parents: DataFrame,
                      overrides: dict[str, str] | None = None) -> DataFrame:
    """Per week, class and student with an absent mark: the days missed, the homeroom teacher and parents to contact.

    ``overrides`` maps class codes to homeroom e-mails that replace the
    teacher found on the class sheet; blank ones are ignored.
    """
    absent = events.filter(F.col("status_code") == 7).groupBy(
        week_monday("attendance_date").alias("week_start"), "student_id").agg(
        F.count(F.lit(1)).alias("absent_lessons"), F.sort_array(F.collect_set("attendance_date")).alias("absent_days"))
    given = literal_table(events.sparkSession, list((overrides or {}).items()), "class_code string, email string").select(
        "class_code", F.nullif(F.lower(strip("email")), F.lit("")).alias("_given"))
    teachers = class_teachers.filter(F.col("valid_to").isNull()).join(staff.select("staff_id", "email"), "staff_id").groupBy(
        "class_code").agg(F.min_by("email", "staff_id").alias("_teacher"))
    return (
        absent.join(enrolments.select("student_id", "class_code"), "student_id")
        .join(students.select("student_id", F.concat_ws(" ", "last_name", "first_name").alias("student_name")), "student_id")
        .join(given, "class_code", "left").join(teachers, "class_code", "left").join(parent_contacts(student_parents, parents), "student_id", "left")
        .select("week_start", "class_code", "student_id", "student_name", "absent_lessons", "absent_days",
                F.coalesce("_given", "_teacher").alias("homeroom_email"),
                F.coalesce("parent_emails", F.array().cast("array<string>")).alias("parent_emails"))
    )


def parent_digest(events: DataFrame, current_marks: DataFrame, students: DataFrame, student_parents: DataFrame,
                  parents: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """One message per week and parent: each child's absences, late arrivals and newly entered marks.

    A mark counts in the week it was entered, by the school's local day. Facts
    are summed per student and week before they meet the parents, so a child of
    two parents is worked out once. Weeks with nothing to tell have no row.
    """
    keys = ["week_start", "student_id"]
    missed = events.filter(F.col("status_code").isin(2, 6, 7)).groupBy(week_monday("attendance_date").alias("week_start"), "student_id").agg(
        F.count_if(F.col("status_code") == 7).alias("absent"), F.count_if(F.col("status_code") != 7).alias("late"))
    mark = F.struct("lesson_date", F.col("group_name_snapshot").alias("group_name"), "assessment")
    entered = current_marks.filter("created_at_src is not null and assessment is not null").groupBy(
        week_monday(local_date("created_at_src", cfg.zone)).alias("week_start"), "student_id").agg(
        F.sort_array(F.collect_list(F.struct("lesson_date", "mark_id", mark.alias("mark")))).alias("_marks"))
    told = missed.join(entered, keys, "full_outer")
    none = F.array().cast(entered.schema["_marks"].dataType)
    child = F.struct(
        "student_id", F.concat_ws(" ", "last_name", "first_name").alias("student_name"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("absent", "late")],
        F.transform(F.coalesce("_marks", none), lambda m: m["mark"]).alias("marks"))
    return (
        told.join(students.select("student_id", "last_name", "first_name"), "student_id")
        .join(student_parents, "student_id").join(parents.select("parent_id", F.col("email").alias("parent_email")), "parent_id")
        .groupBy("week_start", "parent_email").agg(F.sort_array(F.collect_list(child)).alias("children"))
    )


def school_overview(events: DataFrame, students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Weekly absence rate of the school and of each programme, cohort and class, with the change since its last week.

    Events are summed per student and week before anything is joined, so each
    level counts students without a distinct.
    """
    weekly = events.filter("status_code != 0").groupBy(week_monday("attendance_date").alias("week_start"), "student_id").agg(
        F.count(F.lit(1)).alias("lessons"), F.count_if(F.col("status_code") == 7).alias("absent"))
    people = students.select("student_id", "programme_code", F.col("cohort").cast("string").alias("cohort")).join(
        enrolments.groupBy("student_id").agg(F.collect_set("class_code").alias("classes")), "student_id", "left")

    def unit(level: str, name) -> Column:
        return F.struct(F.lit(level).alias("level"), name.alias("unit"))

    fixed = F.array(unit("school", F.lit("all")), unit("programme", F.col("programme_code")), unit("cohort", F.col("cohort")))
    classes = F.transform(F.coalesce("classes", F.array().cast("array<string>")), lambda c: unit("class", c))
    rates = (
        weekly.join(people, "student_id", "left").withColumn("_u", F.explode(F.concat(fixed, classes))).filter("_u.unit is not null")
        .groupBy("week_start", "_u.level", "_u.unit")
        .agg(F.count(F.lit(1)).alias("students"), F.sum("lessons").alias("lessons"), F.sum("absent").alias("absent"))
    )
    # Tenths of a percent, rounded half up in whole numbers.
    rates = rates.withColumn("percent_absent", (F.expr("(2000 * absent + lessons) div (2 * lessons)") / 10).cast("decimal(5,1)"))
    before = F.lag("percent_absent").over(Window.partitionBy("level", "unit").orderBy("week_start"))
    return rates.withColumn("change", (F.col("percent_absent") - before).cast("decimal(5,1)"))


def report_cards(final_marks: DataFrame, subjects: DataFrame, events: DataFrame, students: DataFrame, enrolments: DataFrame,
                 class_teachers: DataFrame, staff: DataFrame) -> DataFrame:
    """Per period and student with a final mark: all final marks by subject, attendance, class and homeroom teacher."""
    keys = ["period_id", "student_id"]
    titled = final_marks.filter("period_id is not null").join(subjects.select("subject_id", F.col("subject_title").alias("subject")), "subject_id", "left")
    mark = F.struct("subject", F.col("group_name_snapshot").alias("group_name"), F.col("final_criterion_raw").alias("criterion"),
                    F.col("assessment_scheme").alias("scheme"), "value")
    ordered = F.sort_array(F.collect_list(F.struct(F.col("subject").isNull().alias("last"), "subject", "final_mark_id", mark.alias("mark"))))
    cards = titled.groupBy(*keys).agg(F.transform(ordered, lambda m: m["mark"]).alias("marks"))
    attended = events.filter("period_id is not null and status_code != 0").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lessons"), F.count_if(F.col("status_code") == 7).alias("absent"),
        F.count_if(F.col("status_code").isin(2, 6)).alias("late"))
    homerooms = class_teachers.filter(F.col("valid_to").isNull()).join(
        staff.select("staff_id", "staff_name"), "staff_id").groupBy("class_code").agg(F.min_by("staff_name", "staff_id").alias("homeroom_name"))
    return (
        cards.join(students.select("student_id", F.concat_ws(" ", "last_name", "first_name").alias("student_name")), "student_id")
        .join(enrolments.select("student_id", "class_code"), "student_id", "left").join(homerooms, "class_code", "left")
        .join(attended, keys, "left")
        .select(F.col("period_id").cast("bigint").alias("period_id"), "student_id", "student_name", "class_code", "homeroom_name", "marks",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lessons", "absent", "late")]))
