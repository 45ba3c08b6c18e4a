"""Ranking operators: top row per group, latest rows per key, first item per id, pagination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_best(df: DataFrame, keys, order) -> DataFrame:
    """The top row per group by ``order`` (a list of column expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys, order_col: str) -> DataFrame:
    """All rows that hold the greatest ``order_col`` of their key (ties kept)."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_max", F.max(order_col).over(w)).filter(F.col(order_col) == F.col("_max")).drop("_max")


def first_per_id(items: DataFrame, batch_cols, id_col: str, order_cols) -> DataFrame:
    """Drop NULL ids and keep each id's first occurrence within a batch, by ``order_cols``.

    Rows are dealt out by id before they are ranked. Ranked where they are read, a
    task would sort all rows of its piece of a file, which unpacks to many times its size.
    """
    w = Window.partitionBy(*batch_cols, id_col).orderBy(*order_cols)
    return (
        items.filter(F.col(id_col).isNotNull())
        .repartition(id_col)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def paginate(rows: DataFrame, owners: DataFrame, owner_keys, order, size: Column | int) -> DataFrame:
    """Cut each owner's ordered rows into pages of ``size``.

    Adds ``rn`` (1-based position), ``page_no``, ``slot`` and ``page_count``. An
    owner with no rows gets one empty page (``rn`` NULL). ``size`` may be a
    column so one plan pages several report kinds.
    """
    size_c = F.lit(size) if isinstance(size, int) else size
    w = Window.partitionBy(*owner_keys).orderBy(*order)
    numbered = rows.withColumn("rn", F.row_number().over(w))
    j = owners.join(numbered.drop(*[c for c in numbered.columns if c in owners.columns and c not in owner_keys]),
                    list(owner_keys), "left")
    n = F.count("rn").over(Window.partitionBy(*owner_keys))
    return (
        j.withColumn("page_no", F.coalesce(((F.col("rn") - 1) / size_c).cast("int") + 1, F.lit(1)))
        .withColumn("slot", ((F.col("rn") - 1) % size_c + 1).cast("int"))
        .withColumn("page_count", F.greatest(F.ceil(n / size_c).cast("int"), F.lit(1)))
    )
