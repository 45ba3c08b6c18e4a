"""Incremental path: apply one new load to stored monthly raw tables.

Each function reads only the months the load can change (a partition filter
on the stored table), merges the load into them and rewrites those months in
place. Applying the same load twice leaves the table unchanged, and applying
the loads one by one gives the same table as landing them all at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.operators.merge import merge_on_hash
from classledger.plans import raw
from classledger.sinks import month_of, overwrite_months, read_back


def _months(df: DataFrame, date_col: str) -> list[str]:
    """Distinct months of one load's rows: a handful, bounded by the load's date window."""
    return sorted(r[0] for r in df.select(month_of(date_col)).distinct().collect() if r[0] is not None)


def _stored_months(spark: SparkSession, table_path: str, months: list[str]) -> DataFrame:
    return read_back(spark, table_path).filter(F.col("month").cast("string").isin(months)).drop("month")


def apply_hash_load(spark: SparkSession, table_path: str, load_rows: DataFrame, keys, date_col: str, scratch: str,
                    slim: Callable[[DataFrame], DataFrame] | None = None, complete: Callable[..., DataFrame] | None = None) -> list[str]:
    """Merge one load's landed rows into a monthly table by content hash; returns the rewritten months.

    ``slim`` leaves out columns that follow from others, so that they are not
    shuffled, and ``complete`` adds them again as the months are written.
    """
    months = _months(load_rows, date_col)
    if not months:
        return []
    stored = _stored_months(spark, table_path, months)
    if slim:
        stored, load_rows = slim(stored), slim(load_rows)
    merged = merge_on_hash(stored, load_rows.select(*stored.columns), keys)
    overwrite_months(spark, table_path, merged.drop("source_hash") if complete else merged, date_col, scratch, complete)
    return months


def apply_attendance_load(spark: SparkSession, table_path: str, load: DataFrame, scratch: str) -> list[str]:
    rows = raw.attendance_load_rows(load)
    return apply_hash_load(spark, table_path, rows, ["id", "attendance_date"], "attendance_date", scratch,
                           raw.attendance_to_merge, raw.attendance_with_lineage)


def apply_timetable_load(spark: SparkSession, table_path: str, load: DataFrame, scratch: str) -> list[str]:
    rows = raw.timetable_load_rows(load)
    return apply_hash_load(spark, table_path, rows, ["lesson_id", "lesson_date"], "lesson_date", scratch)


def apply_marks_load(spark: SparkSession, table_path: str, load: DataFrame, scratch: str,
                     cfg: SchoolConfig = DEFAULT) -> list[str]:
    """Delete the load's covered mark dates and insert its rows, rewriting only the months involved.

    The load covers D-2..D, or D-90..D when it holds a row dated before D-2.
    """
    rows = raw.mark_load_rows(load)
    window = raw.mark_load_windows(load, cfg).first()
    if window is None:
        return []
    lo, hi = window.cover_from, window.cover_to
    covered = {(lo + dt.timedelta(days=i)).strftime("%Y%m") for i in range((hi - lo).days + 1)}
    months = sorted(covered | set(_months(rows, "mark_date")))
    stored = _stored_months(spark, table_path, months)
    new = rows.select(*stored.columns)
    kept = stored.filter(~F.col("mark_date").between(F.lit(lo), F.lit(hi))).join(
        new.select("id", "mark_date"), ["id", "mark_date"], "left_anti")
    overwrite_months(spark, table_path, kept.unionByName(new), "mark_date", scratch)
    return months
