"""Load bookkeeping: per-load audit, changed windows and coverage gaps.

The audit is derived from the feeds themselves (one row per endpoint and load
day) and is append-only: a load's row never changes once written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.plans import raw

AUDIT_COLS = ("endpoint", "fetch_day", "window_from", "window_to", "fetched", "distinct_ids", "dropped", "written")


def _changed_flags(rows: DataFrame, keys) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("fetch_day")
    prev = F.lag("source_hash").over(w)
    return rows.withColumn("_written", prev.isNull() | (prev != F.col("source_hash")))


def _content_flags(rows: DataFrame, keys, fields) -> DataFrame:
    return raw.content_changed(rows, keys, fields, "_written")


def _audit(feed: DataFrame, endpoint: str, date_expr, id_col: str, landed: DataFrame) -> DataFrame:
    base = feed.groupBy("fetch_day").agg(
        F.min(date_expr).alias("window_from"), F.max(date_expr).alias("window_to"),
        F.count(F.lit(1)).alias("fetched"), F.count_distinct(F.col(id_col)).alias("distinct_ids"),
    )
    kept = landed.groupBy("fetch_day").agg(F.count(F.lit(1)).alias("_kept"), F.count_if("_written").alias("written"))
    return base.join(kept, "fetch_day", "left").select(
        F.lit(endpoint).alias("endpoint"), "fetch_day", "window_from", "window_to", "fetched", "distinct_ids",
        (F.col("fetched") - F.coalesce("_kept", F.lit(0))).alias("dropped"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
        raw.batch_id(endpoint, F.col("fetch_day")).alias("batch_id"),
    )


def marks_written(feed: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Flag mark rows a load inserted or changed, given that each load first deletes its covered range.

    A key counts as written unless its previous load returned the same content
    and no load in between covered (and so deleted) its date.
    """
    rows = raw.mark_plain_rows(feed)
    windows = raw.mark_load_windows(feed, cfg)
    covered = windows.select(F.explode(F.sequence("cover_from", "cover_to")).alias("mark_date"), "fetch_day")
    prev_cover = covered.withColumn(
        "_prev_cover", F.lag("fetch_day").over(Window.partitionBy("mark_date").orderBy("fetch_day")))
    w = Window.partitionBy("id", "mark_date").orderBy("fetch_day")
    content = F.struct(*[F.col(c) for c in raw.MARK_FIELDS])
    r = rows.withColumns({"_prev_day": F.lag("fetch_day").over(w), "_prev": F.lag(content).over(w)})
    # One row per load and covered day (at most 91 per load): broadcast, so marks are not shuffled by date.
    r = r.join(F.broadcast(prev_cover), ["mark_date", "fetch_day"], "left")
    deleted_between = F.col("_prev_cover").isNotNull() & (F.col("_prev_cover") > F.col("_prev_day"))
    written = F.col("_prev_day").isNull() | ~F.col("_prev").eqNullSafe(content) | deleted_between
    return r.withColumn("_written", written)


def load_audit(attendance_feed: DataFrame, mark_feed: DataFrame, timetable_feed: DataFrame,
               payloads: DataFrame | None = None, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """One row per endpoint and load: window covered, rows fetched, distinct ids, dropped and written."""
    # Both the first row per load and the comparison of loads group by id: one exchange serves them.
    by_id = attendance_feed.filter(F.col("id").isNotNull()).repartition("id")
    att = _content_flags(raw.attendance_plain_rows(by_id), ["id", "attendance_date"], raw.ATTENDANCE_FIELDS)
    out = _audit(attendance_feed, "attendance", F.coalesce("attendance_date", "date"), "id", att)
    mk = marks_written(mark_feed, cfg)
    out = out.unionByName(_audit(mark_feed, "marks_current", F.col("date"), "id", mk))
    by_lesson = timetable_feed.filter(F.col("lesson_id").isNotNull()).repartition("lesson_id")
    tt = _content_flags(raw.timetable_plain_rows(by_lesson), ["lesson_id", "lesson_date"], raw.TIMETABLE_FIELDS)
    out = out.unionByName(_audit(timetable_feed, "schedule", F.col("lesson_date"), "lesson_id", tt))
    if payloads is not None:
        items = raw.final_mark_items(payloads, cfg)
        fm = raw.first_per_id(items, ["fetch_day"], "id", [F.col("fetched_at"), F.col("pos"), F.col("item_text")]).filter(
            F.col("created").isNotNull())
        fm = fm.withColumn("source_hash", F.sha2(F.col("item_text"), 256))
        fm = _changed_flags(fm, ["id", "created_date"])
        out = out.unionByName(_audit(items, "marks_final", F.col("created_date"), "id", fm))
    return out


def changed_windows(audit: DataFrame, since, as_of) -> DataFrame:
    """Per endpoint, the span of dates loaded after ``since`` up to ``as_of``, capped at ``as_of``; both marks feeds join as 'marks'."""
    a = audit.filter(
        (F.col("fetch_day") > F.lit(since)) & (F.col("fetch_day") <= F.lit(as_of))
        & F.col("window_from").isNotNull() & F.col("window_to").isNotNull()
        & (F.col("window_from") <= F.col("window_to"))
    )
    ep = F.when(F.col("endpoint").isin("marks_current", "marks_final"), F.lit("marks")).otherwise(F.col("endpoint"))
    return a.groupBy(ep.alias("endpoint")).agg(
        F.min("window_from").alias("window_from"), F.least(F.max("window_to"), F.lit(as_of)).alias("window_to")
    )


def missing_days(audit: DataFrame, as_of, min_gap_days: int = 3) -> DataFrame:
    """Days since an endpoint's last loaded window end, when that end is ``min_gap_days`` or more before ``as_of``."""
    last = audit.filter(F.col("window_to").isNotNull() & F.col("endpoint").isin("attendance", "marks_current", "schedule")) \
        .groupBy("endpoint").agg(F.max("window_to").alias("last_to"))
    gap = last.filter(F.datediff(F.lit(as_of), F.col("last_to")) >= min_gap_days)
    days = gap.select("endpoint", F.explode(F.sequence(F.date_add("last_to", 1), F.lit(as_of))).alias("missing_day"))
    return days.filter((F.col("endpoint") != "schedule") | (F.weekday("missing_day") == 0))


def _as_date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def final_marks_window(payloads: DataFrame, d_from, d_to, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Final marks of a backfill: the whole snapshot, filtered afterwards on the creation date."""
    return raw.land_marks_final(payloads, cfg).filter(F.col("created_date").between(F.lit(d_from), F.lit(d_to)))

