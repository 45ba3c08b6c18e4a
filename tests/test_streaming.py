"""The attendance stream equals the batch landing, also when one fetch day's files span micro-batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from classledger.jobs.operations import ATTENDANCE_COLS, stream_attendance
from classledger.plans import raw
from classledger.session import new_run_dir

SCHEMA = ("fetch_day date, item_pos int, id bigint, student_id bigint, lesson_id bigint, student string, grade int, "
          "attendance_date date, date date, status smallint, period_name string, subject_name string")

D1, D2 = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
# Made-up attendance items for the test: two files for the first day, one for the second.
FILE_A = [(D1, 0, 1, 11, 101, "Doe Ann", 5, D1, None, 0, "S1", "Math"),
          (D1, 1, 2, 12, 101, "Roe Bob ", 5, None, D1, 1, "S1", "Math"),
          (D1, 2, None, 13, 101, "Nil Id", 5, D1, None, 1, "S1", "Math")]
FILE_B = [(D1, 5, 1, 11, 101, "Doe Ann", 5, D1, None, 7, "S1", "Math"),
          (D1, 3, 3, 14, 102, "Poe Cy", 6, D1, None, 9, "S1", "Art ")]
FILE_C = [(D2, 0, 1, 11, 101, "Doe Ann", 5, D1, None, 1, "S1", "Math"),
          (D2, 1, 2, 12, 101, "Roe Bob ", 5, D1, None, 1, "S1", "Math"),
          (D2, 2, 3, 14, 102, "Poe Cy", 6, D2, None, 2, "S1", "Art ")]


def rows(df):
    return Counter(tuple(r) for r in df.select(*ATTENDANCE_COLS).collect())


def test_stream_with_a_day_split_over_batches(spark):
    landing = f"{new_run_dir(spark, 'stream-split')}/attendance_feed"
    for day, part in ((D1, FILE_A), (D1, FILE_B), (D2, FILE_C)):
        df = spark.createDataFrame(part, SCHEMA).drop("fetch_day").coalesce(1)
        df.write.mode("append").parquet(f"{landing}/fetch_day={day.isoformat()}")
    everything = spark.createDataFrame(FILE_A + FILE_B + FILE_C, SCHEMA)
    want = rows(raw.land_attendance(everything))
    assert rows(stream_attendance(spark, landing, max_files_per_trigger=1)) == want
    assert rows(stream_attendance(spark, landing, max_files_per_trigger=3)) == want
