"""What a load of current marks covers depends on all of its rows, also those that are not landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from classledger.plans.raw import land_marks_current
from classledger.sources.tables import read_table


def marks(spark, small, rows):
    """Feed rows made up for the test: (load day, id, mark date), other fields empty."""
    schema = read_table(spark, small, "mark_feed").schema
    blank = dict.fromkeys(schema.names)
    return spark.createDataFrame([blank | {"fetch_day": d, "item_pos": i, "id": m, "date": x} for i, (d, m, x) in enumerate(rows)], schema)


def landed(feed):
    return {r.id for r in land_marks_current(feed).select(F.col("id")).collect()}


def test_old_row_without_id_makes_a_load_deep(spark, small):
    old, first, second = dt.date(2025, 10, 1), dt.date(2025, 10, 2), dt.date(2025, 11, 20)
    feed = marks(spark, small, [(first, 1, old), (second, 2, second), (second, None, old)])
    assert landed(feed) == {2}


def test_load_without_ids_empties_its_range(spark, small):
    day = dt.date(2025, 10, 2)
    feed = marks(spark, small, [(day, 1, day), (day + dt.timedelta(1), None, day)])
    assert landed(feed) == set()
