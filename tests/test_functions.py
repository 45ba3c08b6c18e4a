"""Column functions on odd inputs: blanks, NBSP, spreadsheet floats, impossible dates, zones, rounding."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from classledger.functions.dates import (
    daily_report_on, hhmm_span, local_date, parse_sheet_date, parse_ts, period_id, school_year_start, week_monday,
)
from classledger.functions.text import clean_text, digits_to_int, norm_cohort, norm_email, programme_code, strip
from classledger.functions.values import assessment_label, flag, percent, status_code, weight_pct


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_text_cleaning(spark):
    vals = ["  Math ", " IB ", "", "   ", None, "a  b"]
    assert one_col(spark, vals, "string", strip) == ["Math", "IB", "", "", None, "a  b"]
    assert one_col(spark, vals, "string", clean_text) == ["Math", "IB", None, None, None, "a  b"]
    assert one_col(spark, [" A.B@X.org ", "", None], "string", norm_email) == ["a.b@x.org", None, None]


def test_ids_and_cohorts(spark):
    assert one_col(spark, ["123", "123.0", "12a", "", None], "string", digits_to_int) == [123, None, None, None, None]
    assert one_col(spark, ["6.0", " 7 ", "10.5", "x"], "string", norm_cohort) == ["6", "7", "10.5", "x"]


def test_programme_codes(spark):
    vals = ["IB Diploma", "International Baccalaureate", "ipc", "Pearson Edexcel", "State programme", "National", "Other", None]
    assert one_col(spark, vals, "string", programme_code) == ["IB", "IB", "IPC", "PEARSON", "STATE", "STATE", None, None]


def test_flags_and_statuses(spark):
    assert one_col(spark, [1, 0, None, 2], "smallint", flag) == [True, False, False, False]
    assert one_col(spark, [0, 1, 2, 3, 4, 5, 6, 7, 9, None], "smallint", status_code) == [0, 1, 2, 3, 0, 0, 6, 7, 0, 0]


def test_weight_percent_rounds_half_away_and_clamps(spark):
    vals = [decimal.Decimal(v) if v is not None else None for v in ("12.5", "140", "-3", "0", "99.49", None)]
    assert one_col(spark, vals, "decimal(6,2)", weight_pct) == [13, 100, 0, 0, 99, None]


def test_percent_half_up_and_zero_total(spark):
    df = spark.createDataFrame([(1, 16), (0, 0), (2, 3), (1, None)], "n bigint, d bigint")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [decimal.Decimal("6.3"), decimal.Decimal("0.0"), decimal.Decimal("66.7"), decimal.Decimal("0.0")]


def test_sheet_dates(spark):
    vals = ["1.9.2010", "31.02.2010", "2010-09-01", "2010-09-01 00:00:00", "", None, "junk"]
    got = one_col(spark, vals, "string", parse_sheet_date)
    assert got == [dt.date(2010, 9, 1), None, dt.date(2010, 9, 1), dt.date(2010, 9, 1), None, None, None]


def test_timestamps_with_and_without_zone(spark):
    vals = ["2025-10-01T10:00:00Z", "2025-10-01 12:00:00+02:00", "2025-10-01 12:00:00", "2025-12-01 12:00:00",
            "2025-10-01", "", None, "garbage"]
    got = one_col(spark, vals, "string", lambda c: parse_ts(c, "Europe/Podgorica"))
    utc10 = dt.datetime(2025, 10, 1, 10, 0)
    # With no zone the text is local time: UTC+2 in October, UTC+1 in December.
    assert got == [utc10, utc10, utc10, dt.datetime(2025, 12, 1, 11, 0), None, None, None, None]


def test_local_day_near_midnight(spark):
    vals = [dt.datetime(2025, 10, 1, 22, 30), dt.datetime(2025, 12, 1, 23, 30), dt.datetime(2025, 12, 1, 22, 30)]
    df = spark.createDataFrame([(v,) for v in vals], "x timestamp_ntz").select(F.col("x").cast("timestamp").alias("x"))
    got = [r[0] for r in df.select(local_date("x", "Europe/Podgorica")).collect()]
    assert got == [dt.date(2025, 10, 2), dt.date(2025, 12, 2), dt.date(2025, 12, 1)]


def test_calendar_functions(spark):
    days = [dt.date(2025, 9, 1), dt.date(2025, 9, 5), dt.date(2025, 9, 6), dt.date(2025, 12, 28), dt.date(2026, 1, 12),
            dt.date(2025, 8, 31)]
    assert one_col(spark, days, "date", week_monday) == [dt.date(2025, 9, 1)] * 3 + [dt.date(2025, 12, 22),
                                                                                     dt.date(2026, 1, 12), dt.date(2025, 8, 25)]
    assert one_col(spark, days, "date", school_year_start) == [dt.date(2025, 9, 1)] * 5 + [dt.date(2024, 9, 1)]
    assert one_col(spark, days, "date", period_id) == [1, 1, 1, None, 2, None]
    # Friday's daily report comes on Saturday; Saturday's and Sunday's never.
    assert one_col(spark, days, "date", daily_report_on) == [dt.date(2025, 9, 2), dt.date(2025, 9, 6), None, None,
                                                              dt.date(2026, 1, 13), None]


def test_time_span_and_labels(spark):
    df = spark.createDataFrame([("08:00:00", "08:45:00"), ("09:00:00", None)], "a string, b string")
    assert [r[0] for r in df.select(hhmm_span("a", "b")).collect()] == ["08:00-08:45", ""]
    marks = spark.createDataFrame(
        [("Non-grade (En)", decimal.Decimal("5.60")), ("Non-grade (Ru)", decimal.Decimal("1.00")),
         ("6-point", decimal.Decimal("4.50")), ("Non-grade (En)", decimal.Decimal("9.00"))],
        "s string, v decimal(6,2)")
    got = [r[0] for r in marks.select(assessment_label("s", "v")).collect()]
    assert got == ["Excellent job!", "Включайся", "4.50", None]
