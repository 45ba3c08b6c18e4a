"""The timetable office's view: double bookings, and lessons that colleagues cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classledger.functions.text import strip
from classledger.operators.temporal import valid_on


def seconds_of_day(clock: str) -> Column:
    """Seconds since midnight of an ``HH:mm`` or ``HH:mm:ss`` text; NULL if it is neither."""
    part = F.split(clock, ":")
    second = F.coalesce(F.get(part, F.lit(2)).try_cast("int"), F.lit(0))
    return F.get(part, F.lit(0)).try_cast("int") * 3600 + F.get(part, F.lit(1)).try_cast("int") * 60 + second


def lesson_bookings(lessons: DataFrame, lesson_staff: DataFrame, staff: DataFrame, timetable: DataFrame,
                    memberships: DataFrame, raw_timetable: DataFrame) -> DataFrame:
    """Who and what each timed lesson books: ``kind`` (teacher, student or room), ``owner`` and the lesson's time."""
    timed = lessons.withColumns({"starts": seconds_of_day("lesson_start"), "ends": seconds_of_day("lesson_finish")}).filter("starts < ends")
    time = ("lesson_id", "lesson_date", "starts", "ends")

    def booked(kind: str, rows: DataFrame, owner: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), owner.cast("string").alias("owner"), *time)

    teachers = timed.select(*time).join(lesson_staff, "lesson_id").join(staff.select("staff_id", "email"), "staff_id")
    of_group = timed.join(timetable.select("schedule_id", "group_id"), "schedule_id").select("group_id", *time)
    pupils = valid_on(of_group, memberships.select("group_id", "student_id", "valid_from", "valid_to"), "group_id", "lesson_date")
    places = raw_timetable.select("lesson_id", "lesson_date", "building_id", F.nullif(strip("room"), F.lit("")).alias("room"))
    rooms = timed.select(*time).join(places, ["lesson_id", "lesson_date"]).filter("building_id is not null and room is not null")
    return (
        booked("teacher", teachers, F.col("email")).unionByName(booked("student", pupils, F.col("student_id")))
        .unionByName(booked("room", rooms, F.concat_ws("/", F.col("building_id").cast("string"), "room"))).distinct())


def timetable_clashes(bookings: DataFrame) -> DataFrame:
    """Per owner and lesson, how many other lessons book the owner at the same time, and the lowest id of them.

    Lessons meet only inside one owner's day, and all lessons with the same start and
    finish meet the same others. So each lesson is held against the day's distinct
    times, of which there are few however many lessons are booked into one room.
    """
    day = ("kind", "owner", "lesson_date")
    same_time = Window.partitionBy(*day, "starts", "ends")
    by_id = same_time.orderBy("lesson_id")
    before = F.min("lesson_id").over(by_id.rowsBetween(Window.unboundedPreceding, -1))
    lessons = bookings.repartition(*day).withColumns({
        "_n": F.count(F.lit(1)).over(same_time), "_lowest": F.min("lesson_id").over(same_time),
        "_mate": F.coalesce(before, F.lead("lesson_id").over(by_id))})
    times = F.collect_set(F.struct("starts", "ends", "_n", "_lowest")).over(Window.partitionBy(*day))

    def met(time: Column) -> Column:
        same = (time["starts"] == F.col("starts")) & (time["ends"] == F.col("ends"))
        return (time["starts"] < F.col("ends")) & (F.col("starts") < time["ends"]) & ~same

    both = lessons.withColumn("_times", times).withColumn("_met", F.filter("_times", met))
    others = F.aggregate("_met", F.col("_n") - 1, lambda n, time: n + time["_n"])
    lowest = F.least("_mate", F.array_min(F.transform("_met", lambda time: time["_lowest"])))
    return both.select("kind", "owner", "lesson_id", "lesson_date", others.alias("clashes"), lowest.alias("other_lesson_id")).filter("clashes > 0")


def cover_statement(lessons: DataFrame, lesson_staff: DataFrame, staff: DataFrame) -> DataFrame:
    """Per month and teacher: lessons and minutes taken for colleagues, and own ones taken by others.

    The regular teachers of a cover lesson are those of the replaced slot's
    latest regular lesson up to that day, else of the first one after it. Who
    is both a regular and a covering teacher counts as neither.
    """
    minutes = F.greatest(F.coalesce(F.floor((seconds_of_day("lesson_finish") - seconds_of_day("lesson_start")) / 60), F.lit(0)), F.lit(0))
    cover = lessons.filter("is_replacement").select(
        F.col("lesson_id").alias("cover_id"), F.col("lesson_date").alias("day"), "replaced_schedule_id", minutes.cast("bigint").alias("minutes"))
    regular = lessons.filter("not is_replacement").join(lesson_staff.select("lesson_id").distinct(), "lesson_id", "left_semi").select(
        F.col("schedule_id").alias("replaced_schedule_id"), "lesson_id", "lesson_date")
    nearest = F.struct(F.col("lesson_date") <= F.col("day"), -F.abs(F.datediff("lesson_date", "day")), "lesson_id")
    replaced = cover.join(regular, "replaced_schedule_id").groupBy("cover_id").agg(F.max_by("lesson_id", nearest).alias("lesson_id"))

    took = cover.select("cover_id", F.col("cover_id").alias("lesson_id"), F.lit(1).alias("took"))
    roles = took.unionByName(replaced.select("cover_id", "lesson_id", F.lit(0).alias("took"))).join(lesson_staff.select("lesson_id", "staff_id"), "lesson_id")
    one_role = roles.groupBy("cover_id", "staff_id").agg(F.min("took").alias("took"), F.max("took").alias("_most")).filter("took = _most")
    took, missed = F.col("took") == 1, F.col("took") == 0
    return (
        one_role.join(cover.select("cover_id", "day", "minutes"), "cover_id").join(staff.select("staff_id", F.col("email").alias("staff_email")), "staff_id")
        .groupBy(F.trunc("day", "month").alias("month_start"), "staff_email")
        .agg(F.count_if(took).alias("covered_lessons"), F.sum(F.when(took, F.col("minutes")).otherwise(0)).alias("covered_minutes"),
             F.count_if(missed).alias("missed_lessons"), F.sum(F.when(missed, F.col("minutes")).otherwise(0)).alias("missed_minutes")))
