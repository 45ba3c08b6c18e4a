"""Payloads and hashes of raw rows are worked out where they are read or written, not staged and shuffled."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from classledger.plans import incremental, raw
from classledger.plans.model import School
from classledger.session import new_run_dir
from classledger.sinks import read_back, write_monthly
from classledger.sources.tables import Feeds
from tests.test_streaming import D1, D2, FILE_A, FILE_C, SCHEMA


def rows(df, columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_lineage_is_not_staged(spark):
    feed = spark.createDataFrame(FILE_A + FILE_C, SCHEMA)
    folder = new_run_dir(spark, "staged")
    school = School(Feeds(spark, "", {"attendance_feed": feed}), stage_dir=folder)
    want = raw.land_attendance(feed).drop("month")
    assert rows(school.raw_attendance, want.columns) == rows(want, want.columns)
    assert "raw_json" not in read_back(spark, f"{folder}/attendance_content").columns


def test_columns_completed_after_the_shuffle_are_written(spark):
    feed = spark.createDataFrame(FILE_A + [(dt.date(2025, 11, 3), *FILE_C[2][1:7], dt.date(2025, 11, 3), *FILE_C[2][8:])], SCHEMA)
    path = f"{new_run_dir(spark, 'monthly')}/t"
    write_monthly(raw.attendance_content(feed), path, "attendance_date", complete=raw.attendance_with_lineage)
    want, found = raw.land_attendance(feed).drop("month"), read_back(spark, path)
    assert rows(found, want.columns) == rows(want, want.columns)
    assert {r.month for r in found.select("month").distinct().collect()} == {202510, 202511}


def test_mark_payloads_are_not_staged(spark, small):
    folder = new_run_dir(spark, "staged")
    school = School.from_root(spark, small, stage_dir=folder)
    want = raw.land_marks_current(school.feeds.marks).drop("month")
    assert rows(school.raw_marks_current, want.columns) == rows(want, want.columns)
    assert "raw_json" not in read_back(spark, f"{folder}/marks_content").columns


def test_the_register_reads_events_without_storing_all_their_columns(spark, small):
    folder = new_run_dir(spark, "staged")
    school, other = (School.from_root(spark, small, stage_dir=f"{folder}/{i}") for i in range(2))
    assert other.attendance_events.count() and glob.glob(f"{folder}/1/attendance_events")
    assert rows(school.lesson_register, school.lesson_register.columns) == rows(other.lesson_register, school.lesson_register.columns)
    assert not glob.glob(f"{folder}/0/attendance_events")
    plan = school.event_rows.select("lesson_id", "status_code")._jdf.queryExecution().executedPlan().toString()
    assert "student_name_src" not in plan


def test_a_load_is_merged_without_payloads_and_written_with_them(spark, small):
    feed, run = Feeds(spark, small).attendance, new_run_dir(spark, "merged")
    day = feed.agg({"fetch_day": "max"}).first()[0]
    write_monthly(raw.land_attendance(feed.filter(feed.fetch_day < day)), f"{run}/t", "attendance_date")
    incremental.apply_attendance_load(spark, f"{run}/t", feed.filter(feed.fetch_day == day), f"{run}/scratch")
    want = raw.land_attendance(feed).drop("month")
    assert rows(read_back(spark, f"{run}/t"), want.columns) == rows(want, want.columns)
    assert "raw_json" not in read_back(spark, f"{run}/scratch").columns


def test_later_loads_are_merged_without_payloads(spark):
    def merged(land, content_of, feed, keys, fields, raw_cols, complete):
        stored, loads = land(feed.filter(F.col("fetch_day") == D1)), content_of(feed.filter(F.col("fetch_day") > D1))
        found = raw.merge_loads(stored, loads, keys, fields, raw_cols)
        assert not {"raw_json", "source_hash"} & set(found.columns)
        want = land(feed)
        names = [c for c in want.columns if c not in ("month", "staff_map")]
        assert rows(complete(found), names) == rows(want, names)

    merged(raw.land_attendance, raw.attendance_plain_rows, spark.createDataFrame(FILE_A + FILE_C, SCHEMA),
           raw.ATTENDANCE_KEYS, raw.ATTENDANCE_FIELDS, raw.ATTENDANCE_RAW, raw.attendance_with_lineage)

    # Made-up lessons: the first stays as it was, the second gets another room, the third is new.
    def lesson(day, lesson_id, room, staff='{ "7" : "Doe Ann" }'):
        return day, lesson_id, lesson_id, D1, D2, 5, None, "5A", "Math", room, 0, None, lesson_id, D2, 4, "09:00", "09:45", staff

    schema = ("fetch_day date, item_pos int, schedule_id bigint, schedule_start date, schedule_finish date, group_id bigint, building_id bigint, "
              "group string, subject string, room string, is_replacement smallint, replaced_schedule_id bigint, lesson_id bigint, lesson_date date, "
              "day_number smallint, lesson_start string, lesson_finish string, staff string")
    lessons = [lesson(D1, 1, "A"), lesson(D1, 2, "A"), lesson(D2, 1, "A"), lesson(D2, 2, "B"), lesson(D2, 3, None, None)]
    merged(raw.land_timetable, raw.timetable_plain_rows, spark.createDataFrame(lessons, schema),
           raw.TIMETABLE_KEYS, raw.TIMETABLE_FIELDS, raw.TIMETABLE_RAW, raw.timetable_with_lineage)
