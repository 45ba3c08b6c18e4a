"""What the loads did over time: changes of marks and of the timetable, and the completion of attendance registers.

A feed keeps every load, so the state of a fact table after each load follows
from the time each landed row was valid. All loads are worked out in one pass;
no load is replayed by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.functions.dates import week_monday
from classledger.functions.text import strip
from classledger.functions.values import status_code
from classledger.operators.temporal import leading_versions
from classledger.plans import core, raw
from classledger.plans.register import lesson_teachers


# ---------------------------------------------------------------- current marks

def mark_versions(feed: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Every landed mark row with the loads it was valid for.

    A row ends with the next load that covers its date (and so deletes it) or
    returns its id and date again.
    """
    rows = raw.mark_plain_rows(feed)
    # One row per calendar day with the loads that covered it (a lookback's length at most): broadcast.
    covers = raw.mark_load_windows(feed, cfg).select(
        F.explode(F.sequence("cover_from", "cover_to")).alias("mark_date"), "fetch_day"
    ).groupBy("mark_date").agg(F.collect_set("fetch_day").alias("_covers"))
    again = F.lead("fetch_day").over(Window.partitionBy("id", "mark_date").orderBy("fetch_day"))
    deleted = F.array_min(F.filter("_covers", lambda day: day > F.col("fetch_day")))
    return rows.withColumn("_again", again).join(F.broadcast(covers), "mark_date", "left").withColumns({
        "src_day": F.col("fetch_day"), "valid_from": F.col("fetch_day"), "valid_to": F.least("_again", deleted)})


def mark_history(feed: DataFrame, students: DataFrame, groups: DataFrame, forms: DataFrame,
                 cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Current marks as they stood after every load: fact columns with ``valid_from`` and ``valid_to`` load days."""
    span = ("valid_from", "valid_to")
    m = core.mark_fields(mark_versions(feed, cfg), students, cfg, keep=span)
    return core.resolve_marks(leading_versions(m, ["mark_id"], ["src_day", "lesson_date"]), groups, forms, keep=span)


def mark_changes(history: DataFrame) -> DataFrame:
    """One row per load and mark (id and lesson date) that the load inserted, updated or deleted.

    NULLs compare equal. A mark deleted and reloaded with equal values gives no
    row; one that moves to another date is deleted there and inserted here.
    """
    row = F.struct(*[F.col(c) for c in history.columns if c not in ("valid_from", "valid_to")])
    w = Window.partitionBy("mark_id").orderBy("valid_from")
    h = history.select("mark_id", "valid_from", "valid_to", row.alias("_new")).withColumns({
        "_old": F.when(F.lag("valid_to").over(w) == F.col("valid_from"), F.lag("_new").over(w)),
        "_ends": F.col("valid_to").isNotNull() & ~F.lead("valid_from").over(w).eqNullSafe(F.col("valid_to")),
    })
    none = F.lit(None)

    def change(kind: str, day: str, old: str | None, new: str | None) -> Column:
        def value(side, name, kind_):
            return (F.col(side)[name] if side else none).cast(kind_)

        return F.struct(
            F.col(day).alias("fetch_day"), F.col(new or old)["lesson_date"].alias("lesson_date"), F.lit(kind).alias("change"),
            value(old, "value", "decimal(6,2)").alias("old_value"), value(new, "value", "decimal(6,2)").alias("new_value"),
            value(old, "weight_pct", "int").alias("old_weight_pct"), value(new, "weight_pct", "int").alias("new_weight_pct"))

    had = F.col("_old").isNotNull()
    same_date = had & (F.col("_old")["lesson_date"] == F.col("_new")["lesson_date"])
    found = F.array(
        F.when(~F.coalesce(same_date, F.lit(False)), change("inserted", "valid_from", None, "_new")),
        F.when(had & ~same_date, change("deleted", "valid_from", "_old", None)),
        F.when(same_date & ~F.col("_old").eqNullSafe(F.col("_new")), change("updated", "valid_from", "_old", "_new")),
        F.when(F.col("_ends"), change("deleted", "valid_to", "_new", None)),
    )
    out = h.select("mark_id", F.explode(F.filter(found, lambda c: c.isNotNull())).alias("_c"))
    return out.select("_c.fetch_day", "mark_id", "_c.lesson_date", "_c.change", "_c.old_value", "_c.new_value",
                      "_c.old_weight_pct", "_c.new_weight_pct")


# ---------------------------------------------------------------- attendance registers

def attendance_history(feed: DataFrame, students: DataFrame, lessons: DataFrame) -> DataFrame:
    """Status of every attendance event as it stood after each load, with ``valid_from`` and ``valid_to`` load days."""
    rows = raw.attendance_plain_rows(feed.filter(F.col("id").isNotNull()).repartition("id"))
    key = ["id", "attendance_date"]
    changed = raw.content_changed(rows, key, ["student_id", "lesson_id", "status"]).filter("_changed")
    v = changed.select(
        F.col("id").alias("attendance_id"), "student_id", "lesson_id", "attendance_date", status_code("status").alias("status_code"),
        F.col("fetch_day").alias("valid_from"),
        F.lead("fetch_day").over(Window.partitionBy(*key).orderBy("fetch_day")).alias("valid_to"),
    )
    v = v.join(students.select("student_id"), "student_id", "left_semi").join(
        lessons.select("lesson_id"), "lesson_id", "left_semi")
    v = leading_versions(v, ["student_id", "lesson_id"], ["attendance_date", "attendance_id"])
    return leading_versions(v, ["attendance_id"], ["attendance_date", "lesson_id"])


def register_completion(history: DataFrame, lessons: DataFrame, lesson_staff: DataFrame, staff: DataFrame) -> DataFrame:
    """Per lesson with attendance: the load after which its register stayed filled, and how long that took.

    A register is filled while it has events and none of them is unmarked
    (status 0). ``completed_on`` is NULL if it is not filled after the last load.
    """
    unmarked = (F.col("status_code") == 0).cast("int")
    steps = history.select("lesson_id", F.explode(F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("events"), unmarked.alias("unmarked")),
        F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("events"), (-unmarked).alias("unmarked")),
    )).alias("_s")).select("lesson_id", "_s.*").filter(F.col("day").isNotNull())
    daily = steps.groupBy("lesson_id", "day").agg(F.sum("events").alias("events"), F.sum("unmarked").alias("unmarked"))
    so_far = Window.partitionBy("lesson_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = daily.select("lesson_id", "day", F.sum("events").over(so_far).alias("events"),
                         F.sum("unmarked").over(so_far).alias("unmarked"))
    state = state.withColumn("filled", (F.col("events") > 0) & (F.col("unmarked") == 0))
    state = state.withColumn("_open", F.max(F.when(~F.col("filled"), F.col("day"))).over(Window.partitionBy("lesson_id")))
    done = state.groupBy("lesson_id").agg(
        F.max_by("events", "day").alias("events"),
        F.min(F.when(F.col("_open").isNull() | (F.col("day") > F.col("_open")), F.col("day"))).alias("completed_on"),
    ).filter(F.col("events") > 0)
    teachers = lesson_teachers(lesson_staff, staff).select("lesson_id", "staff_email")
    return done.join(lessons.select("lesson_id", "lesson_date"), "lesson_id").join(teachers, "lesson_id", "left").select(
        "lesson_id", "lesson_date", "staff_email", "completed_on", F.datediff("completed_on", "lesson_date").alias("days_open"))


# ---------------------------------------------------------------- timetable

def timetable_changes(feed: DataFrame) -> DataFrame:
    """Lessons cancelled, added or changed between two loads that published the same week.

    Each load's weeks are known from one small table, so a lesson's next and
    previous loads tell all three kinds of change in one pass over the lessons.
    """
    content = F.struct(F.nullif(strip("room"), F.lit("")).alias("room"), F.col("lesson_start").alias("start"),
                       F.col("lesson_finish").alias("finish"), F.array_sort(F.map_keys("staff_map")).alias("staff"))
    rows = raw.timetable_plain_rows(feed).select("lesson_id", "lesson_date", "fetch_day", week_monday("lesson_date").alias("week"), content.alias("now"))
    in_week = Window.partitionBy("week").orderBy("fetch_day")
    loads = rows.select("week", "fetch_day").distinct().withColumns(
        {"_before": F.lag("fetch_day").over(in_week), "_after": F.lead("fetch_day").over(in_week)})
    of_lesson = Window.partitionBy("lesson_id", "lesson_date").orderBy("fetch_day")
    r = rows.join(loads, ["week", "fetch_day"]).withColumns({
        "_last": F.lag(F.struct("fetch_day", "now")).over(of_lesson), "_next": F.lead("fetch_day").over(of_lesson)})
    none = F.lit(None).cast(rows.schema["now"].dataType)

    def change(kind: str, day: str, old: Column, new: Column) -> Column:
        return F.struct(F.col(day).alias("fetch_day"), F.lit(kind).alias("change"), old.alias("old"), new.alias("new"))

    was_there = F.col("_last.fetch_day").eqNullSafe(F.col("_before"))
    found = F.array(
        F.when(F.col("_before").isNotNull() & ~was_there, change("added", "fetch_day", none, F.col("now"))),
        F.when(F.col("_before").isNotNull() & was_there & ~F.col("_last.now").eqNullSafe(F.col("now")),
               change("changed", "fetch_day", F.col("_last.now"), F.col("now"))),
        F.when(F.col("_after").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_after")), change("cancelled", "_after", F.col("now"), none)))
    out = r.select("lesson_id", "lesson_date", F.explode(F.array_compact(found)).alias("_c"))
    sides = [F.col(f"_c.{side}.{c}").alias(f"{side}_{c}") for c in ("room", "start", "finish", "staff") for side in ("old", "new")]
    return out.select("_c.fetch_day", "lesson_id", "lesson_date", "_c.change", *sides)
