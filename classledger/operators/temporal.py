"""Interval operators: gaps and islands, point-in-interval joins and period lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_islands(points: DataFrame, keys, date_col: str, gap_days: int = 14,
                 from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """Group each key's dates into islands; a date more than ``gap_days`` after the previous one opens a new island.

    Returns one row per island with its first and last date. Points are made
    distinct first. Both windows share one partitioning and ordering, so the
    plan has a single shuffle on ``keys``.
    """
    keys = list(keys)
    pts = points.select(*keys, date_col).where(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev = F.lag(date_col).over(w)
    opens = F.when(prev.isNull() | (F.datediff(F.col(date_col), prev) > gap_days), 1).otherwise(0)
    numbered = pts.withColumn("_open", opens).withColumn(
        "_island", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_island").agg(
        F.min(date_col).alias(from_col), F.max(date_col).alias(to_col)
    ).drop("_island")


def merge_islands(intervals: DataFrame, keys, gap_days: int = 14, from_col: str = "valid_from",
                  to_col: str = "valid_to") -> DataFrame:
    """Unite each key's intervals that overlap or lie at most ``gap_days`` apart.

    With islands of :func:`date_islands` and single new dates (as intervals of one
    day) this gives the islands of all dates, without the dates inside the old ones.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(from_col, to_col)
    reached = F.max(to_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.datediff(F.col(from_col), reached) > gap_days), 1).otherwise(0)
    numbered = intervals.select(*keys, from_col, to_col).withColumn("_open", opens).withColumn(
        "_island", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_island").agg(
        F.min(from_col).alias(from_col), F.max(to_col).alias(to_col)).drop("_island")


def valid_on(facts: DataFrame, intervals: DataFrame, key, date_col: str,
             from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """Point-in-interval join: every interval of the same key containing the date (both ends inclusive, NULL end open).

    An equi-join on the key with a residual range filter; the key's interval
    list is small, so it plans as a hash or sort-merge join on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    iv = intervals.alias("iv")
    f = facts.alias("f")
    cond = [F.col(f"f.{k}") == F.col(f"iv.{k}") for k in keys]
    cond.append(F.col(f"f.{date_col}") >= F.col(f"iv.{from_col}"))
    cond.append(F.col(f"iv.{to_col}").isNull() | (F.col(f"f.{date_col}") <= F.col(f"iv.{to_col}")))
    other = [c for c in intervals.columns if c not in keys and c not in facts.columns]
    return f.join(iv, cond, "inner").select("f.*", *[F.col(f"iv.{c}") for c in other])


def assign_period(df: DataFrame, periods: DataFrame, date_col: str, out_col: str = "period_id") -> DataFrame:
    """Left range join to a small period table (holiday dates get NULL).

    The period table has a handful of rows, so it is broadcast.
    """
    p = F.broadcast(periods.select(
        F.col("period_id").alias("_pid"), F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe")
    ))
    j = df.join(p, F.col(date_col).between(F.col("_ps"), F.col("_pe")), "left")
    return j.withColumn(out_col, F.col("_pid")).drop("_pid", "_ps", "_pe")


def leading_versions(versions: DataFrame, keys, order, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Which of a key's versions leads at each time, as consecutive intervals.

    A version holds from ``start`` up to but not including ``end`` (NULL: still
    open); while several hold, the greatest by the ``order`` columns leads. The
    result has the columns of ``versions`` with ``start`` and ``end`` narrowed to
    the time the row leads, cut wherever any version of the key starts or ends.
    Times with no version have no row, nor have NULL keys. Everything is grouped
    on ``keys``, so one exchange serves all steps; the work per key grows with
    its versions times the versions that hold at once.
    """
    keys = list(keys)
    rest = [c for c in versions.columns if c not in (*keys, start, end)]
    cuts = versions.select(*keys, F.explode(F.array(start, end)).alias("_cut")).filter(F.col("_cut").isNotNull()).distinct()
    spans = cuts.withColumn("_next", F.lead("_cut").over(Window.partitionBy(*keys).orderBy("_cut")))
    held = spans.join(versions, keys).filter(
        (F.col(start) <= F.col("_cut")) & (F.col(end).isNull() | (F.col("_cut") < F.col(end))))
    best = held.groupBy(*keys, "_cut", "_next").agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_lead"))
    flat = best.select(*keys, *[F.col("_lead")[c].alias(c) for c in rest], F.col("_cut").alias(start), F.col("_next").alias(end))
    return flat.select(*versions.columns)
