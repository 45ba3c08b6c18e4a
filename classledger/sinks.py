"""Writers for warehouse tables and report documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_monthly(df: DataFrame, path: str, date_col: str, mode: str = "overwrite",
                  complete: Callable[..., DataFrame] | None = None) -> None:
    """Write a fact table partitioned by ``month`` (yyyyMM of ``date_col``).

    Rows are rebalanced by month before writing so each month gets few files;
    adaptive execution splits a large month over several tasks instead of
    sending it to one. Files are sorted by date so Parquet min/max statistics
    skip well. With dynamic partition overwrite only the months present in
    ``df`` are replaced. ``complete`` adds columns that follow from others once
    the rows are in place, so that they are not shuffled; it is given the rows and
    the name of a column to keep.
    """
    if "month" not in df.columns:
        df = df.withColumn("month", F.date_format(date_col, "yyyyMM"))
    df = df.hint("rebalance", "month").sortWithinPartitions("month", date_col)
    if complete:
        df = complete(df, "month")
    df.write.mode(mode).partitionBy("month").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def file_documents(pages: DataFrame, folder: str) -> DataFrame:
    """File each document as JSON lines, one per page, under its ``document_path`` in ``folder``.

    A task writes a document page by page to a file of its own and then moves it
    into place, so a document is there whole or not at all, also when a task is
    repeated. Returns ``path`` and ``pages`` of the documents filed.
    """

    def file(batches):
        places, root = FileSystem.from_uri(folder)
        rows = ((path, line) for batch in batches for path, line in zip(batch["document_path"], batch["line"]))
        for path, lines in groupby(rows, key=itemgetter(0)):
            target, n = f"{root}/{path}", 0
            draft = f"{target}.{uuid.uuid4().hex[:12]}"
            places.create_dir(target.rpartition("/")[0], recursive=True)
            with places.open_output_stream(draft) as out:
                for _, line in lines:
                    out.write(line.encode() + b"\n")
                    n += 1
            places.move(draft, target)
            yield pd.DataFrame({"path": [path], "pages": [n]})

    page = F.to_json(F.struct(*[c for c in pages.columns if c != "document_path"]))
    ordered = pages.select("document_path", "page_no", page.alias("line")).repartition("document_path").sortWithinPartitions(
        "document_path", "page_no")
    return ordered.mapInPandas(file, "path string, pages int")


def month_of(date_col: str):
    return F.date_format(date_col, "yyyyMM")


def overwrite_months(spark: SparkSession, table_path: str, changed: DataFrame, date_col: str, scratch: str,
                     complete: Callable[..., DataFrame] | None = None) -> None:
    """Replace only the months present in ``changed`` in a monthly table.

    The new months are first written to a scratch folder (a job cannot
    overwrite the files it reads), then replace their month folders in the
    table with dynamic partition overwrite; every other month stays as it is.
    ``complete`` adds columns that follow from others to the second copy only.
    """
    write_monthly(changed, scratch, date_col)
    staged = read_back(spark, scratch).withColumn("month", F.col("month").cast("string"))
    if complete:
        staged = complete(staged, "month")
    (
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("month").parquet(table_path)
    )
