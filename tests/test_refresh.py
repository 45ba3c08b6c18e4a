"""A refreshed warehouse equals one built from everything, and keeps the files of months that no load touched."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from classledger.operators.temporal import date_islands, merge_islands
from classledger.sources.tables import Feeds


def content(df):
    cols = sorted(c for c in df.columns if c != "part")
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.select(*cols).collect())


def feeds_upto(spark, root, day, workbooks="sheet_rows"):
    feeds = Feeds(spark, root)
    for t in ("attendance_feed", "mark_feed", "timetable_feed", "api_payloads"):
        feeds._cache[t] = feeds.table(t).filter(F.col("fetch_day") <= F.lit(day))
    feeds._cache["sheet_rows"] = feeds.table(workbooks)
    return feeds


def test_islands_stretched_by_new_dates_equal_those_of_all_dates(spark):
    day = dt.date(2026, 1, 1)
    dates = [(k, day + dt.timedelta(days=(i * i * (k + 3)) % 200)) for k in range(5) for i in range(20)]
    old, new = (spark.createDataFrame(d, "k int, d date") for d in (dates[::2], dates[1::2]))
    stretched = date_islands(old, ["k"], "d").unionByName(new.select("k", F.col("d").alias("valid_from"), F.col("d").alias("valid_to")))
    assert content(merge_islands(stretched, ["k"])) == content(date_islands(old.union(new), ["k"], "d"))
