"""Date and timestamp column functions: parsing, local days and calendar buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from classledger.config import PERIODS
from classledger.functions.text import strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sheet_date(c) -> Column:
    """Spreadsheet date: d.M.yyyy, else ISO yyyy-MM-dd (a trailing time is ignored), else NULL."""
    s = strip(c)
    dotted = F.when(s.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"), F.try_to_timestamp(s, F.lit("d.M.yyyy")))
    iso = F.when(
        s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$"),
        F.try_to_timestamp(F.regexp_extract(s, r"^(\d{4}-\d{1,2}-\d{1,2})", 1), F.lit("yyyy-M-d")),
    )
    return F.coalesce(dotted, iso).cast("date")


_TS_BODY = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
_TS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_ts(c, zone: str) -> Column:
    """ISO timestamp text with a space or 'T', and 'Z', an offset or no zone.

    Text with no zone is local time in ``zone``. Anything else (empty, junk, a
    bare date) is NULL. The session time zone must be UTC.
    """
    s = strip(c)
    zoned = s.rlike(_TS_BODY + _TS_ZONE)
    plain = s.rlike(_TS_BODY + "$")
    ts = s.try_cast("timestamp")
    return F.when(zoned, ts).when(plain, F.to_utc_timestamp(ts, zone))


def local_date(ts, zone: str) -> Column:
    """Calendar day of an instant in ``zone`` (session zone UTC)."""
    return F.to_date(F.from_utc_timestamp(_col(ts), zone))


def week_monday(d) -> Column:
    return F.trunc(_col(d), "week").cast("date")


def is_school_day(d) -> Column:
    """Monday to Friday."""
    return F.weekday(_col(d)) <= 4


def school_year_start(d, month: int = 9, day: int = 1) -> Column:
    """Latest ``month``-``day`` (1 September) on or before the date."""
    d = _col(d)
    y = F.year(d)
    this_year = F.make_date(y, F.lit(month), F.lit(day))
    return F.when(d >= this_year, this_year).otherwise(F.make_date(y - 1, F.lit(month), F.lit(day)))


def period_id(d, periods=PERIODS) -> Column:
    """Academic period containing the date, NULL on holidays."""
    d = _col(d)
    expr = None
    for p in periods:
        cond = d.between(F.lit(p.start_date), F.lit(p.end_date))
        expr = F.when(cond, F.lit(p.period_id).cast("bigint")) if expr is None else expr.when(cond, F.lit(p.period_id).cast("bigint"))
    return expr


def daily_report_on(d) -> Column:
    """Day the daily report on this date is produced: the next day if it falls Tuesday to Saturday."""
    nxt = F.date_add(_col(d), 1)
    return F.when(F.weekday(nxt).between(1, 5), nxt)


def daily_report_day(as_of) -> Column:
    """Day a daily report produced on ``as_of`` covers: yesterday, for Tuesday to Saturday only."""
    a = _col(as_of)
    return F.when(F.weekday(a).between(1, 5), F.date_sub(a, 1))


def hhmm_span(start, finish) -> Column:
    """'HH:MM-HH:MM' from two HH:mm:ss strings, '' if either end is missing."""
    s, f = _col(start), _col(finish)
    return F.when(s.isNull() | f.isNull(), F.lit("")).otherwise(
        F.concat(F.substring(s, 1, 5), F.lit("-"), F.substring(f, 1, 5))
    )


def lit_date(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)
