"""Aggregation operators used by the loaders and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(df: DataFrame, keys, cond: Column, total: str = "n_total", matched: str = "n_matched") -> DataFrame:
    """Total and filtered row counts per group (map-side combined)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total), F.count_if(cond).alias(matched))


def modal_value(df: DataFrame, keys, value: str, count_nulls: bool = False, out: str | None = None) -> DataFrame:
    """Most frequent value per group; ties go to the smallest value.

    With ``count_nulls`` NULL is a value: it wins with the highest count but
    loses ties. Otherwise NULLs are ignored and a group of only NULLs is absent.
    Counting happens per (group, value) first, so no group is ever collected.
    """
    out = out or value
    src = df if count_nulls else df.filter(F.col(value).isNotNull())
    counts = src.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct((-F.col("_n")).alias("a"), F.col(value).isNull().alias("b"), F.col(value).alias("c"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(value), order).alias(out))


def first_non_empty(df: DataFrame, keys, cols, order: str | Column) -> DataFrame:
    """Per group, each column's first non-NULL value in ``order``."""
    o = F.col(order) if isinstance(order, str) else order
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def ordered_list(df: DataFrame, keys, order_cols, item: Column, out: str, sep: str | None = None) -> DataFrame:
    """Ordered array (or joined string) of ``item`` per group, sorted by ``order_cols``.

    The sort key travels with each item so the order is exact whatever the
    shuffle order. A group's list is a single report's detail rows.
    """
    s = F.struct(*[c.alias(f"_k{i}") if isinstance(c, Column) else F.col(c).alias(f"_k{i}") for i, c in enumerate(order_cols)],
                 item.alias("_item"))
    arr = F.transform(F.array_sort(F.collect_list(s)), lambda x: x["_item"])
    if sep is not None:
        arr = F.array_join(arr, sep)
    return df.groupBy(*keys).agg(arr.alias(out))


def distinct_counts(df: DataFrame, keys, unit_cols, flag: Column) -> DataFrame:
    """Exact number of distinct units, of flagged units, and the difference."""
    unit = F.struct(*[F.col(c) for c in unit_cols])
    return df.groupBy(*keys).agg(
        F.count_distinct(unit).alias("n_all"),
        F.count_distinct(F.when(flag, unit)).alias("n_flagged"),
    ).withColumn("n_other", F.col("n_all") - F.col("n_flagged"))
