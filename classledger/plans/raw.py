"""Raw layer: land every feed into keyed tables with lineage.

A feed holds many loads (one per ``fetch_day``). Applying the loads one after
another with a hash merge gives the same table as one windowed pass over all
loads, so the full history is landed in a single job: one shuffle on the key,
a ``lag`` to spot the loads that changed a row, and an aggregate that keeps
the newest content and the lineage of the load that last changed it. The
incremental path (one new load merged into the stored table) uses
:func:`classledger.operators.merge.merge_on_hash` and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classledger.config import DEFAULT, SchoolConfig
from classledger.functions.dates import parse_sheet_date, parse_ts
from classledger.functions.text import (
    clean_text, collapse_spaces, digits_to_int, norm_cohort, norm_email, norm_key, norm_name,
    short_name_parts, strip,
)
from classledger.functions.values import lenient_int, payload_hash, row_json
from classledger.operators.ranking import first_per_id
from classledger.sources.envelopes import explode_items, field, is_integer_field, item_json
from classledger.sources.sheets import header_map, sheet_records

LINEAGE = ("src_day", "source_system", "endpoint", "raw_json", "ingested_at", "source_hash", "batch_id")

ATTENDANCE_FIELDS = ("student_id", "lesson_id", "student", "grade", "status", "period_name", "subject_name")
TIMETABLE_FIELDS = (
    "schedule_id", "schedule_start", "schedule_finish", "group_id", "building_id", "group_name",
    "subject_name", "room", "is_replacement", "replaced_schedule_id", "day_number", "lesson_start",
    "lesson_finish", "staff_map",
)
MARK_FIELDS = (
    "period", "subject", "group_name", "id_student", "value", "created", "assesment", "control", "flex",
    "weight", "form", "grade", "student",
)
FINAL_MARK_FIELDS = (
    "period", "subject_id", "subject_title", "group_name", "id_student", "value", "final_criterion",
    "assesment", "created", "grade", "student",
)


def feed_order(feed: DataFrame, position: str = "item_pos") -> list:
    """Order of rows within one load: response position, then the smallest row.

    Two different rows at one position are a feed fault; comparing the
    remaining columns in order (NULLs last) makes the pick deterministic and
    prefers the row with values filled in.
    """
    rest = [c for c in feed.columns if c not in (position, "fetch_day")]
    return [F.col(position)] + [F.col(c).asc_nulls_last() for c in rest]


def batch_id(endpoint: str, day: Column) -> Column:
    """One batch id per load: endpoint and load day."""
    return F.concat(F.lit(endpoint + "-"), F.date_format(day, "yyyyMMdd"))


def with_lineage(df: DataFrame, endpoint: str, source_system: str, raw_cols, hash_cols,
                 day_col: str = "fetch_day") -> DataFrame:
    """Add the lineage columns: load day, source, endpoint, payload JSON, load time, hash and batch id."""
    return df.withColumns({
        "src_day": F.col(day_col),
        "source_system": F.lit(source_system),
        "endpoint": F.lit(endpoint),
        "raw_json": row_json(*raw_cols),
        "ingested_at": F.col(day_col).cast("timestamp"),
        "source_hash": payload_hash(row_json(*hash_cols)),
        "batch_id": batch_id(endpoint, F.col(day_col)),
    })


def fold_loads(rows: DataFrame, keys, fields, order_col: str = "fetch_day") -> DataFrame:
    """Final state of a keyed table after applying every load in ``order_col`` order with a hash merge.

    ``rows`` holds one row per key per load with lineage columns. Each key keeps
    the newest load's fields and the lineage of the first load of the last run
    of loads that returned identical content (``src_day`` of that load).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order_col)
    marked = rows.withColumn(
        "_changed",
        F.lag("source_hash").over(w).isNull() | (F.lag("source_hash").over(w) != F.col("source_hash")),
    )
    content = F.struct(*[F.col(c) for c in fields])
    lineage = F.struct(*[F.col(c) for c in LINEAGE])
    agg = marked.groupBy(*keys).agg(
        F.max_by(content, F.col(order_col)).alias("_c"),
        F.max_by(lineage, F.when(F.col("_changed"), F.col(order_col))).alias("_l"),
    )
    return agg.select(*keys, *[F.col(f"_c.{c}").alias(c) for c in fields],
                      *[F.col(f"_l.{c}").alias(c) for c in LINEAGE])


def content_changed(rows: DataFrame, keys, fields, out: str = "_changed", order_col: str = "fetch_day") -> DataFrame:
    """Flag each load row whose content differs from the previous load of its key (first loads included).

    NULLs compare equal; maps compare as their JSON text, as the payload hash does.
    """
    types = dict(rows.dtypes)
    comparable = F.struct(*[F.to_json(F.col(c)) if types[c].startswith("map") else F.col(c) for c in fields])
    w = Window.partitionBy(*keys).orderBy(order_col)
    return rows.withColumn("_cmp", comparable).withColumn(
        out, ~F.lag("_cmp").over(w).eqNullSafe(F.col("_cmp"))).drop("_cmp")


def newest_content(rows: DataFrame, keys, fields, raw_cols, order_col: str = "fetch_day") -> DataFrame:
    """Land every load of a keyed feed at once: same result as applying them in order with a hash merge.

    ``rows`` holds one row per key per load without lineage. Per key, a
    ``lag`` over the loads spots the ones whose content differs from the
    previous load of that key (NULLs equal; maps compared as JSON text, as the
    hash does). The newest content wins, and ``order_col`` is the first load of
    the last run of identical content. All that :func:`landed` needs to add the
    lineage is kept, so the payload need not be stored or shuffled.
    """
    keys, fields = list(keys), list(fields)
    extra = [c for c in raw_cols if c not in keys and c not in fields]
    marked = content_changed(rows.select(*keys, order_col, *fields, *extra), keys, fields, "_changed", order_col)
    agg = marked.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(order_col)).alias("_c"),
        F.max_by(F.struct(F.col(order_col).alias("_day"), *[F.col(c) for c in extra]),
                 F.when(F.col("_changed"), F.col(order_col))).alias("_l"),
    )
    return agg.select(
        *keys, *[F.col(f"_c.{c}").alias(c) for c in fields], *[F.col(f"_l.{c}").alias(c) for c in extra],
        F.col("_l._day").alias(order_col),
    )


def merge_loads(stored: DataFrame, loads: DataFrame, keys, fields, raw_cols) -> DataFrame:
    """Merge one or more whole later loads (one row per key and ``fetch_day``, without lineage) into landed rows.

    The stored row counts as the load that last changed it, so one pass gives what
    merging the loads one by one in the order of their days would. As in
    :func:`newest_content` the lineage is left to add; of the stored payload only the
    columns are taken that nothing else has.
    """
    extra = [f for f in loads.schema.fields if f.name in set(raw_cols) - {*keys, *fields}]
    payload = F.from_json("raw_json", StructType(extra))
    old = stored.select(*keys, F.col("src_day").alias("fetch_day"), *fields, *[payload[f.name].alias(f.name) for f in extra])
    return newest_content(old.unionByName(loads.select(*old.columns)), keys, fields, raw_cols)


# ---------------------------------------------------------------- attendance

ATTENDANCE_KEYS = ("id", "attendance_date")
ATTENDANCE_RAW = ("id", "student_id", "lesson_id", "student", "grade", "attendance_date", "date", "status",
                  "period_name", "subject_name")
ATTENDANCE_HASH = ("id", "attendance_date") + ATTENDANCE_FIELDS


def attendance_plain_rows(feed: DataFrame) -> DataFrame:
    """Per load: NULL ids drop, each id keeps its first row by position, the date is attendance_date else date."""
    first = first_per_id(feed, ["fetch_day"], "id", feed_order(feed))
    return first.withColumn("attendance_date", F.coalesce("attendance_date", "date")).filter(
        F.col("attendance_date").isNotNull()
    )


def attendance_load_rows(feed: DataFrame) -> DataFrame:
    """One load's landed rows with lineage, as merged by the incremental path and the stream."""
    return with_lineage(attendance_plain_rows(feed), "attendance", "api", ATTENDANCE_RAW, ATTENDANCE_HASH)


def attendance_content(feed: DataFrame) -> DataFrame:
    """One row per (id, attendance_date) after all loads, without the lineage that its columns give.

    The feed is hash-partitioned on ``id`` once; the first-row pick per load
    and the fold per (id, date) both group on ``id`` and reuse that exchange.
    """
    by_id = feed.filter(F.col("id").isNotNull()).repartition("id")
    return newest_content(attendance_plain_rows(by_id), ATTENDANCE_KEYS, ATTENDANCE_FIELDS, ATTENDANCE_RAW)


def attendance_with_lineage(content: DataFrame, *keep: str) -> DataFrame:
    """The raw table of stored content; ``keep`` names further columns to carry along."""
    out = with_lineage(content, "attendance", "api", ATTENDANCE_RAW, ATTENDANCE_HASH)
    return out.select(*ATTENDANCE_KEYS, *ATTENDANCE_FIELDS, *LINEAGE, *keep)


def attendance_to_merge(landed: DataFrame) -> DataFrame:
    """Landed attendance without the lineage that its columns give; the hash is kept as bytes to tell changed rows.

    Only the payload has the second date of the feed, which :func:`attendance_with_lineage` needs.
    """
    return landed.select(
        *ATTENDANCE_KEYS, *ATTENDANCE_FIELDS, F.from_json("raw_json", "date date")["date"].alias("date"),
        F.col("src_day").alias("fetch_day"), F.unhex("source_hash").alias("source_hash"))


def land_attendance(feed: DataFrame) -> DataFrame:
    """Raw attendance: one row per (id, attendance_date) after all loads, with lineage and ``month``."""
    return attendance_with_lineage(attendance_content(feed)).withColumn("month", F.date_format("attendance_date", "yyyyMM"))


# ---------------------------------------------------------------- timetable

def parse_staff_map(c: Column) -> Column:
    """Staff JSON object of id to name; '{}', '[]', NULL or junk give an empty map."""
    empty = F.create_map().cast("map<string,string>")
    parsed = F.from_json(c, "map<string,string>", {"mode": "PERMISSIVE"})
    return F.coalesce(F.when(F.trim(c).startswith("{"), parsed), empty)


TIMETABLE_KEYS = ("lesson_id", "lesson_date")
TIMETABLE_RAW = ("lesson_id", "lesson_date") + TIMETABLE_FIELDS[:-1] + ("staff_raw",)
TIMETABLE_HASH = ("lesson_id", "lesson_date") + TIMETABLE_FIELDS


def timetable_plain_rows(feed: DataFrame) -> DataFrame:
    """Per load: rows with a lesson id and date, first per (lesson, date) by position, staff parsed to a map."""
    kept = feed.filter(F.col("lesson_id").isNotNull() & (F.col("lesson_id") != 0) & F.col("lesson_date").isNotNull())
    w = Window.partitionBy("fetch_day", "lesson_id", "lesson_date").orderBy(*feed_order(feed))
    first = kept.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return first.select(
        "fetch_day", "lesson_id", "lesson_date", "schedule_id", "schedule_start", "schedule_finish",
        "group_id", "building_id", F.col("group").alias("group_name"), F.col("subject").alias("subject_name"),
        "room", "is_replacement", "replaced_schedule_id", "day_number", "lesson_start", "lesson_finish",
        parse_staff_map(F.col("staff")).alias("staff_map"), F.col("staff").alias("staff_raw"),
    )


def timetable_load_rows(feed: DataFrame) -> DataFrame:
    out = with_lineage(timetable_plain_rows(feed), "schedule", "api", TIMETABLE_RAW, TIMETABLE_HASH)
    return out.drop("staff_raw")


def timetable_content(feed: DataFrame) -> DataFrame:
    """One row per (lesson_id, lesson_date) after all loads, without lineage; cancelled lessons are not removed.

    One exchange on ``lesson_id`` serves both the first-row pick and the fold.
    """
    by_lesson = feed.filter(F.col("lesson_id").isNotNull()).repartition("lesson_id")
    return newest_content(timetable_plain_rows(by_lesson), TIMETABLE_KEYS, TIMETABLE_FIELDS, TIMETABLE_RAW)


def timetable_with_lineage(content: DataFrame, *keep: str) -> DataFrame:
    out = with_lineage(content, "schedule", "api", TIMETABLE_RAW, TIMETABLE_HASH)
    return out.select(*TIMETABLE_KEYS, *TIMETABLE_FIELDS, *LINEAGE, *keep)


def land_timetable(feed: DataFrame) -> DataFrame:
    """Raw timetable: one row per (lesson_id, lesson_date) with lineage and ``month``."""
    return timetable_with_lineage(timetable_content(feed)).withColumn("month", F.date_format("lesson_date", "yyyyMM"))


# ---------------------------------------------------------------- current marks

MARK_KEYS = ("id", "mark_date")


def mark_plain_rows(feed: DataFrame) -> DataFrame:
    """Per load: NULL ids drop, each id keeps its first row by position; rows with no date drop."""
    first = first_per_id(feed, ["fetch_day"], "id", feed_order(feed))
    return first.withColumnRenamed("date", "mark_date").filter(F.col("mark_date").isNotNull())


def mark_load_rows(feed: DataFrame) -> DataFrame:
    return with_lineage(mark_plain_rows(feed), "marks_current", "api", MARK_KEYS + MARK_FIELDS, MARK_KEYS + MARK_FIELDS)


def mark_load_windows(feed: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Date range each marks load covers: D-2..D, or D-90..D for a deep load (one with a row dated before D-2).

    Taken from the feed itself: rows that are not landed, such as those without
    an id, still tell what the load asked for.
    """
    per = feed.groupBy("fetch_day").agg(F.min("date").alias("_oldest"))
    deep = F.coalesce(F.col("_oldest") < F.date_sub("fetch_day", cfg.daily_lookback_days), F.lit(False))
    return per.select(
        "fetch_day",
        F.when(deep, F.date_sub("fetch_day", cfg.deep_lookback_days))
        .otherwise(F.date_sub("fetch_day", cfg.daily_lookback_days)).alias("cover_from"),
        F.col("fetch_day").alias("cover_to"),
        deep.alias("deep"),
    )


def marks_content(feed: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Current marks without lineage: each mark date holds what the latest load covering it returned.

    Equivalent to deleting each load's covered range and reloading it, in load
    order: a row survives unless a later load covers its date. The covered-day
    table has one row per calendar day, so its size is bounded by the calendar.
    """
    rows = mark_plain_rows(feed)
    windows = mark_load_windows(feed, cfg)
    covered = windows.select(
        F.explode(F.sequence("cover_from", "cover_to")).alias("mark_date"), "fetch_day"
    ).groupBy("mark_date").agg(F.max("fetch_day").alias("_last_cover"))
    # One row per calendar day: broadcast, so marks are never shuffled by date.
    alive = rows.join(F.broadcast(covered), "mark_date", "left").filter(
        F.col("_last_cover").isNull() | (F.col("_last_cover") <= F.col("fetch_day"))
    )
    w = Window.partitionBy("id", "mark_date").orderBy(F.col("fetch_day").desc())
    return alive.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*MARK_KEYS, *MARK_FIELDS, "fetch_day")


def marks_with_lineage(content: DataFrame, *keep: str) -> DataFrame:
    out = with_lineage(content, "marks_current", "api", MARK_KEYS + MARK_FIELDS, MARK_KEYS + MARK_FIELDS)
    return out.select(*MARK_KEYS, *MARK_FIELDS, *LINEAGE, *keep)


def land_marks_current(feed: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Raw current marks with lineage and ``month``."""
    return marks_with_lineage(marks_content(feed, cfg)).withColumn("month", F.date_format("mark_date", "yyyyMM"))


# ---------------------------------------------------------------- snapshot endpoints

def final_mark_items(payloads: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    items = explode_items(payloads.filter(F.col("endpoint") == "marks_final"))
    subj_is_int = is_integer_field("item", "subject")
    created_txt = field("item", "created", "string")
    created = parse_ts(created_txt, cfg.zone)
    out = items.select(
        "fetch_day", "fetched_at", "pos",
        field("item", "id", "bigint").alias("id"),
        field("item", "period", "string").alias("period"),
        F.when(subj_is_int, field("item", "subject", "bigint")).alias("subject_id"),
        F.when(~subj_is_int, field("item", "subject", "string")).alias("subject_title"),
        field("item", "group_name", "string").alias("group_name"),
        field("item", "id_student", "bigint").alias("id_student"),
        field("item", "value", "decimal(10,4)").alias("value"),
        field("item", "final_criterion", "string").alias("final_criterion"),
        field("item", "assesment", "string").alias("assesment"),
        created.alias("created"),
        F.when(created.isNotNull(), F.to_date(F.substring(strip(created_txt), 1, 10))).alias("created_date"),
        field("item", "grade", "int").alias("grade"),
        field("item", "student", "string").alias("student"),
        item_json("item").alias("item_text"),
    )
    return out


def land_marks_final(payloads: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Raw final marks: one row per (id, created_date); items whose ``created`` does not parse drop."""
    items = final_mark_items(payloads, cfg)
    first = first_per_id(items, ["fetch_day"], "id", [F.col("fetched_at"), F.col("pos"), F.col("item_text")])
    kept = first.filter(F.col("created").isNotNull())
    rows = kept.withColumns({
        "src_day": F.col("fetch_day"),
        "source_system": F.lit("api"),
        "endpoint": F.lit("marks_final"),
        "raw_json": F.col("item_text"),
        "ingested_at": F.col("fetched_at"),
        "source_hash": payload_hash(row_json("id", "created_date", *FINAL_MARK_FIELDS)),
        "batch_id": batch_id("marks_final", F.col("fetch_day")),
    })
    out = fold_loads(rows, ["id", "created_date"], FINAL_MARK_FIELDS)
    return out.withColumn("month", F.date_format("created_date", "yyyyMM"))


def snapshot_fold(items: DataFrame, key: str, fields, order: Column, endpoint: str) -> DataFrame:
    """Latest state per key over snapshots, with first and last day seen and lineage of the newest snapshot."""
    content = F.struct(*[F.col(c) for c in fields], F.col("item_text").alias("raw_json"),
                       F.col("fetched_at").alias("ingested_at"), F.col("fetch_day").alias("src_day"))
    agg = items.groupBy(key).agg(
        F.max_by(content, order).alias("_c"),
        F.min("fetch_day").alias("first_seen_src_day"),
        F.max("fetch_day").alias("last_seen_src_day"),
    )
    return agg.select(
        key, *[F.col(f"_c.{c}").alias(c) for c in fields], "first_seen_src_day", "last_seen_src_day",
        F.col("_c.src_day").alias("src_day"), F.lit("api").alias("source_system"), F.lit(endpoint).alias("endpoint"),
        F.col("_c.raw_json").alias("raw_json"), F.col("_c.ingested_at").alias("ingested_at"),
        payload_hash(F.col("_c.raw_json")).alias("source_hash"), batch_id(endpoint, F.col("_c.src_day")).alias("batch_id"),
    )


SUBJECT_FIELDS = ("title", "in_curriculum", "in_olymp", "department", "closed")


def land_subjects(payloads: DataFrame) -> DataFrame:
    """Raw subjects: newest snapshot's fields per id, first and last day seen."""
    items = explode_items(payloads.filter(F.col("endpoint") == "subjects")).select(
        "fetch_day", "fetched_at", "pos",
        field("item", "id", "bigint").alias("id"),
        field("item", "title", "string").alias("title"),
        field("item", "in_curriculum", "smallint").alias("in_curriculum"),
        field("item", "in_olymp", "smallint").alias("in_olymp"),
        field("item", "department", "string").alias("department"),
        field("item", "closed", "smallint").alias("closed"),
        item_json("item").alias("item_text"),
    ).filter(F.col("id").isNotNull())
    order = F.struct(F.col("fetch_day"), F.col("fetched_at"), (-F.col("pos")).alias("p"))
    return snapshot_fold(items, "id", SUBJECT_FIELDS, order, "subjects")


WORK_FORM_FIELDS = (
    "form_name", "form_description", "form_area", "form_control", "form_weight", "form_percent",
    "form_created", "form_archived", "form_deleted",
)


def land_work_forms(payloads: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Raw work forms: latest occurrence per id over (fetch_day, department, position)."""
    items = explode_items(payloads.filter(F.col("endpoint") == "work_forms")).select(
        "fetch_day", "fetched_at", "department", "pos",
        field("item", "id_form", "bigint").alias("id_form"),
        field("item", "form_name", "string").alias("form_name"),
        field("item", "form_description", "string").alias("form_description"),
        field("item", "form_area", "smallint").alias("form_area"),
        field("item", "form_control", "smallint").alias("form_control"),
        field("item", "form_weight", "decimal(6,2)").alias("form_weight"),
        field("item", "form_percent", "smallint").alias("form_percent"),
        parse_ts(field("item", "form_created", "string"), cfg.zone).alias("form_created"),
        parse_ts(field("item", "form_archived", "string"), cfg.zone).alias("form_archived"),
        parse_ts(field("item", "form_deleted", "string"), cfg.zone).alias("form_deleted"),
        item_json("item").alias("item_text"),
    ).filter(F.col("id_form").isNotNull())
    # A repeated response of one department and day is ordered by fetch time, then content.
    order = F.struct(F.col("fetch_day"), F.col("department"), F.col("pos"), F.col("fetched_at"), F.col("item_text"))
    return snapshot_fold(items, "id_form", WORK_FORM_FIELDS, order, "work_forms")


# ---------------------------------------------------------------- spreadsheets

def _sheet_lineage(df: DataFrame, endpoint: str, src_day, hash_cols) -> DataFrame:
    day = F.lit(src_day).cast("date")
    return df.withColumns({
        "src_day": day,
        "first_seen_src_day": day,
        "last_seen_src_day": day,
        "source_system": F.lit("sheet"),
        "endpoint": F.lit(endpoint),
        "ingested_at": day.cast("timestamp"),
        "source_hash": payload_hash(row_json(*hash_cols)),
        "batch_id": batch_id(endpoint, day),
    })


def student_rows(sheets: DataFrame, hmap: DataFrame | None = None) -> DataFrame:
    recs = sheet_records(sheets, "students", hmap)
    return recs.select(
        "file_name", "row_no", "cells", "blank",
        digits_to_int(strip("id")).alias("student_id"),
        clean_text("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        clean_text("gender").alias("gender"),
        parse_sheet_date("dob").alias("dob"),
        clean_text("email").alias("email"),
        F.nullif(norm_cohort("cohort"), F.lit("")).alias("cohort"),
        clean_text("class_name").alias("class_name"),
        clean_text("program").alias("program"),
        F.lit(None).cast("string").alias("parents_raw"),
    )


STUDENT_COLS = ("student_id", "first_name", "last_name", "gender", "dob", "email", "cohort", "class_name",
                "program", "parents_raw")


def land_students(sheets: DataFrame, src_day="2026-03-02", hmap: DataFrame | None = None) -> DataFrame:
    """Raw students: one row per integer id; the row with the highest row_no wins."""
    rows = student_rows(sheets, hmap).filter(F.col("student_id").isNotNull())
    w = Window.partitionBy("student_id").orderBy(F.col("row_no").desc(), F.col("file_name").desc())
    best = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    best = best.withColumn("raw_json", F.to_json(F.col("cells")))
    return _sheet_lineage(best, "students", src_day, ("raw_json",)).select(
        *STUDENT_COLS, "raw_json", "src_day", "first_seen_src_day", "last_seen_src_day", "source_system",
        "endpoint", "ingested_at", "source_hash", "batch_id",
    )


def staff_rows(sheets: DataFrame, hmap: DataFrame | None = None) -> DataFrame:
    recs = sheet_records(sheets, "staff", hmap)
    return recs.select(
        "file_name", "row_no", "cells", "blank",
        norm_email("email").alias("staff_email"),
        digits_to_int(strip("id")).alias("staff_id"),
        norm_name("staff_name").alias("staff_name"),
        clean_text("gender").alias("gender"),
        clean_text("department").alias("department"),
        clean_text("position").alias("position"),
        norm_key("department").alias("department_key"),
        norm_key("position").alias("position_key"),
    )


def _sheet_order() -> Column:
    """Row order of merged sheet rows: row number, then file name when several files are combined."""
    return F.struct(F.col("row_no"), F.col("file_name"))


def land_staff(sheets: DataFrame, src_day="2026-03-02", hmap: DataFrame | None = None) -> DataFrame:
    """Raw staff: one row per lower-cased e-mail, each field the first non-empty value in sheet order."""
    rows = staff_rows(sheets, hmap).filter(F.col("staff_email").isNotNull())
    o = _sheet_order()
    agg = rows.groupBy("staff_email").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in ("staff_id", "staff_name", "gender")]
    )
    agg = agg.withColumn("raw_json", row_json("staff_email", "staff_id", "staff_name", "gender"))
    return _sheet_lineage(agg, "staff", src_day, ("raw_json",))


def land_staff_positions(sheets: DataFrame, src_day="2026-03-02", hmap: DataFrame | None = None) -> DataFrame:
    """Raw staff positions: one row per (e-mail, department key, position key); first spelling, last payload."""
    rows = staff_rows(sheets, hmap).filter(F.col("staff_email").isNotNull())
    o = _sheet_order()
    agg = rows.groupBy("staff_email", "department_key", "position_key").agg(
        F.min_by(F.struct("department", "position"), o).alias("_first"),
        F.max_by(F.to_json(F.col("cells")), o).alias("raw_json"),
    ).select("staff_email", "department_key", "position_key", "_first.department", "_first.position", "raw_json")
    return _sheet_lineage(agg, "staff_positions", src_day, ("raw_json",))


def parent_rows(sheets: DataFrame, hmap: DataFrame | None = None) -> DataFrame:
    recs = sheet_records(sheets, "parents", hmap)
    return recs.select(
        "file_name", "row_no", "cells", "blank",
        norm_email("email").alias("parent_email"),
        digits_to_int(strip("id")).alias("parent_id"),
        norm_name("parent").alias("parent_name"),
        norm_name("student").alias("student_name"),
        F.coalesce(clean_text("grade"), F.lit("")).alias("grade"),
    )


def accepted_parent_rows(sheets: DataFrame, hmap: DataFrame | None = None) -> DataFrame:
    rows = parent_rows(sheets, hmap)
    return rows.filter(F.col("parent_email").isNotNull() & (F.col("parent_id").isNotNull() | F.col("parent_name").isNotNull()))


def land_parents(sheets: DataFrame, src_day="2026-03-02", hmap: DataFrame | None = None) -> DataFrame:
    """Raw parents: one row per lower-cased e-mail, first non-empty id and name in sheet order."""
    rows = accepted_parent_rows(sheets, hmap)
    o = _sheet_order()
    agg = rows.groupBy("parent_email").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in ("parent_id", "parent_name")]
    )
    agg = agg.withColumn("raw_json", row_json("parent_email", "parent_id", "parent_name"))
    return _sheet_lineage(agg, "parents", src_day, ("raw_json",))


def student_name_index(students: DataFrame) -> DataFrame:
    """One row per (lower 'last first', class) key of the student snapshot; the highest id wins."""
    name_key = F.lower(collapse_spaces(F.concat(F.col("last_name"), F.lit(" "), F.col("first_name"))))
    return (
        students.select(name_key.alias("_name_key"), F.coalesce(strip("class_name"), F.lit("")).alias("_grade_key"), "student_id")
        .filter(F.col("_name_key").isNotNull())
        .groupBy("_name_key", "_grade_key").agg(F.max("student_id").alias("student_id"))
    )


def land_parent_links(sheets: DataFrame, students: DataFrame, src_day="2026-03-02",
                      hmap: DataFrame | None = None) -> DataFrame:
    """Raw parent links: one row per (e-mail, student name, grade), the student matched by name and class."""
    rows = accepted_parent_rows(sheets, hmap).filter(F.col("student_name").isNotNull())
    o = _sheet_order()
    links = rows.groupBy("parent_email", "student_name", "grade").agg(
        F.min_by("parent_id", o).alias("parent_id"),
        F.max_by(F.to_json(F.col("cells")), o).alias("raw_json"),
    )
    idx = student_name_index(students)
    j = links.join(
        idx,
        (F.lower(F.col("student_name")) == F.col("_name_key")) & (F.col("grade") == F.col("_grade_key")),
        "left",
    ).drop("_name_key", "_grade_key")
    return _sheet_lineage(j, "parent_links", src_day, ("raw_json",)).select(
        "parent_email", "student_name", "grade", "student_id", "parent_id", "raw_json", *[c for c in LINEAGE if c != "raw_json"],
        "first_seen_src_day", "last_seen_src_day",
    )


def class_rows(sheets: DataFrame, hmap: DataFrame | None = None) -> DataFrame:
    recs = sheet_records(sheets, "classes", hmap)
    return recs.select(
        "file_name", "row_no", "cells", "blank",
        clean_text("title").alias("title"),
        F.nullif(norm_cohort("cohort"), F.lit("")).alias("cohort"),
        clean_text("staff_member").alias("homeroom_short"),
        lenient_int("students_count").alias("students_count"),
    )


def match_short_name(classes: DataFrame, staff: DataFrame, short_col: str = "homeroom_short") -> DataFrame:
    """Match "Surname I." to staff on first name token and the initial of the second.

    One candidate is 'matched' (e-mail and id returned, id 0 as NULL), none or an
    unparsable name 'not_found', more 'ambiguous'. Staff are reduced to one row
    per (surname, initial) with a count before the join, so each class row meets
    at most one staff row.
    """
    tokens = F.split(strip("staff_name"), r"(?U)\s+")
    cand = (
        staff.filter(F.col("staff_name").isNotNull())
        .select(F.lower(F.get(tokens, 0)).alias("_sn"), F.upper(F.substring(F.get(tokens, 1), 1, 1)).alias("_ini"),
                "staff_email", "staff_id")
        .filter(F.col("_ini").isNotNull() & (F.col("_ini") != ""))
        .groupBy("_sn", "_ini")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("staff_email", "staff_id")).alias("_one"))
    )
    surname, initial = short_name_parts(short_col)
    c = classes.withColumns({"_sn": surname, "_ini": initial})
    j = c.join(cand, ["_sn", "_ini"], "left")
    status = F.when(F.col("_n") == 1, F.lit("matched")).when(F.col("_n") > 1, F.lit("ambiguous")).otherwise(F.lit("not_found"))
    matched = status == "matched"
    return j.withColumns({
        "match_status": status,
        "match_method": F.when(matched, F.lit("surname+initial")),
        "homeroom_email": F.when(matched, F.col("_one.staff_email")),
        "homeroom_staff_id": F.when(matched, F.nullif(F.col("_one.staff_id"), F.lit(0))),
    }).drop("_sn", "_ini", "_n", "_one")


def land_classes(sheets: DataFrame, staff: DataFrame, src_day="2026-03-02", hmap: DataFrame | None = None) -> DataFrame:
    """Raw classes: one row per title (last row wins) with the homeroom teacher matched to staff."""
    rows = class_rows(sheets, hmap).filter(F.col("title").isNotNull())
    w = Window.partitionBy("title").orderBy(F.col("row_no").desc(), F.col("file_name").desc())
    best = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    m = match_short_name(best, staff).withColumn("raw_json", F.to_json(F.col("cells")))
    return _sheet_lineage(m, "classes", src_day, ("raw_json",)).select(
        "title", "cohort", "homeroom_short", "students_count", "homeroom_email", "homeroom_staff_id",
        "match_status", "match_method", "raw_json", *[c for c in LINEAGE if c != "raw_json"],
        "first_seen_src_day", "last_seen_src_day",
    )


def sheet_quarantine(sheets: DataFrame, hmap: DataFrame | None = None) -> DataFrame:
    """Data rows the roster loaders reject, with the first reason that applies."""
    if hmap is None:
        hmap = header_map(sheets)
    st = student_rows(sheets, hmap).select(
        "file_name", "row_no", F.lit("students").alias("workbook"),
        F.when(F.col("blank"), "blank_row").when(F.col("student_id").isNull(), "bad_id").alias("reason"))
    sf = staff_rows(sheets, hmap).select(
        "file_name", "row_no", F.lit("staff").alias("workbook"),
        F.when(F.col("blank"), "blank_row").when(F.col("staff_email").isNull(), "no_email").alias("reason"))
    pr = parent_rows(sheets, hmap).select(
        "file_name", "row_no", F.lit("parents").alias("workbook"),
        F.when(F.col("blank"), "blank_row").when(F.col("parent_email").isNull(), "no_email")
        .when(F.col("parent_id").isNull() & F.col("parent_name").isNull(), "no_id_or_name").alias("reason"))
    cl = class_rows(sheets, hmap).select(
        "file_name", "row_no", F.lit("classes").alias("workbook"),
        F.when(F.col("blank"), "blank_row").when(F.col("title").isNull(), "no_title").alias("reason"))
    return st.unionByName(sf).unionByName(pr).unionByName(cl).filter(F.col("reason").isNotNull())
