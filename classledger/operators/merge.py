"""Merge operators that return a table's next state as a DataFrame.

Plain Parquet has no MERGE, so each operator computes the merged table; the
caller writes it to a new location (or rewrites only the touched partitions).
Every merge is a single shuffle on the key (full outer or anti join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classledger.session import new_run_dir


def _key_cond(t: DataFrame, s: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = t[k] == s[k]
        cond = c if cond is None else cond & c
    return cond


def merge_on_hash(target: DataFrame, source: DataFrame, keys, hash_col: str = "source_hash") -> DataFrame:
    """Insert new keys; replace a row only when its hash differs, so unchanged rows keep their lineage.

    Target rows missing from the source stay.
    """
    cols = target.columns
    t = target.alias("t")
    s = source.select(*cols).alias("s")
    j = t.join(s, list(keys), "full_outer")
    take_s = F.col(f"t.{hash_col}").isNull() | (
        F.col(f"s.{hash_col}").isNotNull() & (F.col(f"s.{hash_col}") != F.col(f"t.{hash_col}"))
    )
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        else:
            out.append(F.when(take_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*out)


def merge_snapshot(target: DataFrame, source: DataFrame, keys, business, hash_col: str = "source_hash",
                   always=("src_day", "ingested_at", "batch_id", "last_seen_src_day"),
                   first_seen: str = "first_seen_src_day") -> DataFrame:
    """Snapshot merge: business columns change only with the hash; lineage columns always move.

    ``first_seen`` takes the minimum of both sides; columns in ``always`` and the
    hash take the source value whenever the key is in the source.
    """
    cols = target.columns
    t = target.alias("t")
    s = source.select(*cols).alias("s")
    j = t.join(s, list(keys), "full_outer")
    in_s = F.col(f"s.{hash_col}").isNotNull()
    changed = F.col(f"t.{hash_col}").isNull() | (in_s & (F.col(f"s.{hash_col}") != F.col(f"t.{hash_col}")))
    out = []
    for c in cols:
        tc, sc = F.col(f"t.{c}"), F.col(f"s.{c}")
        if c in keys:
            out.append(F.col(c))
        elif c == first_seen:
            out.append(F.least(tc, sc).alias(c))
        elif c in always or c == hash_col:
            out.append(F.when(in_s, sc).otherwise(tc).alias(c))
        elif c in business or c == "raw_json":
            out.append(F.when(changed, sc).otherwise(tc).alias(c))
        else:
            out.append(F.when(in_s, sc).otherwise(tc).alias(c))
    return j.select(*out)


def merge_fill(target: DataFrame, source: DataFrame, keys, prefer_new=(), prefer_old=()) -> DataFrame:
    """Upsert that protects known values.

    Columns in ``prefer_new`` take the new value unless it is NULL; columns in
    ``prefer_old`` keep the old value unless it is NULL; others take the source row.
    """
    cols = target.columns
    t = target.alias("t")
    s = source.select(*cols).alias("s")
    j = t.join(s, list(keys), "full_outer")
    in_s = F.col("s.__present").isNotNull() if "__present" in cols else None
    present = F.lit(True)
    for k in keys:
        present = present & F.col(f"s.{k}").isNotNull()
    out = []
    for c in cols:
        tc, sc = F.col(f"t.{c}"), F.col(f"s.{c}")
        if c in keys:
            out.append(F.col(c))
        elif c in prefer_new:
            out.append(F.coalesce(sc, tc).alias(c))
        elif c in prefer_old:
            out.append(F.coalesce(tc, sc).alias(c))
        else:
            out.append(F.when(present, sc).otherwise(tc).alias(c))
    del in_s
    return j.select(*out)


def upsert(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Type-1 overwrite: the source row wins, NULLs included."""
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(source.select(*target.columns))


def upsert_if_distinct(target: DataFrame, source: DataFrame, keys, compare) -> DataFrame:
    """Upsert that labels each row ``insert``, ``update`` or ``unchanged`` in ``change``.

    A row updates only if one of ``compare`` is distinct (NULL-safe) from its old value.
    Target rows the source lacks are labelled ``kept``.
    """
    cols = target.columns
    t = target.alias("t")
    s = source.select(*cols).alias("s")
    j = t.join(s, list(keys), "full_outer")
    t_in = F.lit(True)
    s_in = F.lit(True)
    for k in keys:
        t_in = t_in & F.col(f"t.{k}").isNotNull()
        s_in = s_in & F.col(f"s.{k}").isNotNull()
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    change = (
        F.when(~t_in, F.lit("insert"))
        .when(~s_in, F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    take_s = change.isin("insert", "update")
    out = [F.col(k) for k in keys]
    out += [F.when(take_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols if c not in keys]
    return j.select(*out, change.alias("change"))


def insert_missing(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Add keys the target lacks; never update."""
    new = source.select(*target.columns).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def replace_window(target: DataFrame, source: DataFrame, date_col: str, d_from, d_to) -> DataFrame:
    """Delete an inclusive date range and reload it from the source; an empty source empties the range."""
    inside = F.col(date_col).between(F.lit(d_from), F.lit(d_to))
    keep = target.filter(~inside | F.col(date_col).isNull())
    return keep.unionByName(source.select(*target.columns).filter(inside))


def replace_days(target: DataFrame, source: DataFrame, date_col: str, days) -> DataFrame:
    """Delete the listed days and reload them; days between them stay."""
    days = list(days)
    on_days = F.col(date_col).isin(*[F.lit(d) for d in days])
    keep = target.filter(~on_days | F.col(date_col).isNull())
    return keep.unionByName(source.select(*target.columns).filter(on_days))


def row_number_in_order(df: DataFrame, order_col: str, out: str) -> DataFrame:
    """1-based position of each row in ``order_col`` order, computed without a single-task window.

    Rows are range-partitioned on the order column and written with their
    partition's number, so that counting and numbering see the same partitions
    (a range shuffle run twice may cut elsewhere). Each row is numbered inside its
    partition and shifted by the row count of all earlier ones. The offset table
    has one row per partition, so it is broadcast.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "ordered-keys")
    df.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    parts = spark.read.parquet(path)
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def assign_keys(target: DataFrame, source: DataFrame, natural_key: str, id_col: str) -> DataFrame:
    """Give each new natural key a surrogate id after the current maximum, in natural-key order.

    Existing ids never change. New keys are numbered by :func:`row_number_in_order`
    (a range shuffle, not one task); the offset is the target's maximum id, one
    value read on the driver.
    """
    new = source.join(target.select(natural_key), natural_key, "left_anti")
    base = target.agg(F.max(id_col)).first()[0] or 0
    ranked = row_number_in_order(new, natural_key, "_rank")
    ranked = ranked.withColumn(id_col, (F.lit(base) + F.col("_rank")).cast("bigint"))
    return target.unionByName(ranked.select(*target.columns))
