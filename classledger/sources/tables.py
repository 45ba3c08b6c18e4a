"""Readers for the landed feed tables.

The nightly loaders receive API responses flattened to one row per item, whole
JSON envelopes for snapshot endpoints, and spreadsheet rows as lists of cell
strings. Each lives in one Parquet dataset under a root folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = (
    "attendance_feed",
    "mark_feed",
    "timetable_feed",
    "api_payloads",
    "sheet_rows",
    "staff_roles",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Feeds:
    """The raw inputs of one warehouse run, read lazily from a root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def attendance(self) -> DataFrame:
        return self.table("attendance_feed")

    @property
    def marks(self) -> DataFrame:
        return self.table("mark_feed")

    @property
    def timetable(self) -> DataFrame:
        return self.table("timetable_feed")

    @property
    def payloads(self) -> DataFrame:
        return self.table("api_payloads")

    @property
    def sheets(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def roles(self) -> DataFrame:
        return self.table("staff_roles")


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small fixed table (code lists, parameters, run summaries) built inside the JVM.

    ``spark.createDataFrame`` on a Python list gives a plan backed by a Python
    RDD, so every job that reads it starts Python workers. Here the rows travel
    as one JSON literal parsed by ``from_json``, so the table is a plain JVM
    plan and costs a handful of calls to build whatever its size.
    """
    import json

    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    names = [f.name for f in struct.fields]
    text = json.dumps([dict(zip(names, row)) for row in rows], default=str, ensure_ascii=False)
    parsed = F.from_json(F.lit(text), f"array<{struct.simpleString()}>")
    return spark.range(1).select(F.inline(parsed)).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])
